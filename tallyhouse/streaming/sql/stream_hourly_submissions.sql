SELECT organization_id, date_trunc('hour', submitted_at) AS hour_start, count(*) AS n_submitted,
       count(*) - count(answer) AS n_blank, count(DISTINCT survey_id) AS n_surveys
FROM invited WHERE submitted = 1 GROUP BY ALL
