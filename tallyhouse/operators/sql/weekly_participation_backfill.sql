WITH moments AS (
    SELECT organization_id, survey_id, created_at AS moment, 1 AS invited, 0 AS shown FROM dated
    UNION ALL
    SELECT organization_id, survey_id, greatest(created_at, submitted_at), 0, 1
    FROM dated WHERE submitted = 1
),
tuesdays AS (SELECT *, date_trunc('week', moment) + INTERVAL 41 HOUR AS tuesday FROM moments),
runs AS (
    SELECT organization_id, survey_id, tuesday::DATE + if(moment <= tuesday, 0, 7) AS run_day,
           sum(invited) AS n_invited, sum(shown)::BIGINT AS n_new
    FROM tuesdays GROUP BY ALL
)
SELECT organization_id, survey_id, run_day,
       (sum(n_invited) OVER (PARTITION BY survey_id))::BIGINT AS n_responses, n_new,
       (sum(n_new) OVER (PARTITION BY survey_id ORDER BY run_day))::BIGINT AS n_submitted,
       n_submitted / n_responses AS participation_rate
FROM runs
