WITH days AS (SELECT DISTINCT organization_id, survey_day AS earlier_day FROM dated),
followers AS (
    SELECT r.*, ((survey_day - earlier_day) // 7)::INT AS weeks_since,
           avg(submitted) OVER (PARTITION BY r.organization_id) AS usual
    FROM dated r
    ASOF JOIN days d ON r.organization_id = d.organization_id AND survey_day > earlier_day
)
SELECT weeks_since, count(DISTINCT organization_id) AS n_organizations,
       count(DISTINCT survey_id) AS n_surveys, count(*) AS n_responses,
       avg(submitted) AS participation_rate, avg(usual) AS expected_rate
FROM followers GROUP BY ALL
