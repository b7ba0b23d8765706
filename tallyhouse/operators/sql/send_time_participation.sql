SELECT isodow(created_at)::INT AS send_weekday, hour(created_at)::INT AS send_hour,
       count(DISTINCT organization_id) AS n_organizations, count(DISTINCT survey_id) AS n_surveys,
       count(*) AS n_responses, avg(submitted) AS participation_rate, avg(usual) AS expected_rate
FROM (SELECT *, avg(submitted) OVER (PARTITION BY organization_id) AS usual FROM dated)
GROUP BY ALL
