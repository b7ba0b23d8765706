WITH rates AS (
    SELECT organization_id, survey_id, created_at, sum(submitted)::DOUBLE / count(*) AS rate
    FROM dated GROUP BY ALL
),
falls AS (
    SELECT *, coalesce(rate < lag(rate) OVER w, false) AS fell, lead(rate) OVER w IS NULL AS is_last
    FROM rates WINDOW w AS (PARTITION BY organization_id ORDER BY created_at, survey_id)
),
runs AS (
    SELECT *, sum((NOT fell)::INT)
        OVER (PARTITION BY organization_id ORDER BY created_at, survey_id) AS run
    FROM falls
)
SELECT organization_id, arg_max(survey_id, rate) AS start_survey_id,
       arg_min(survey_id, rate) AS end_survey_id, count(*) - 1 AS n_falls,
       max(rate) AS start_rate, min(rate) AS end_rate, bool_or(is_last) AS ongoing
FROM runs GROUP BY organization_id, run HAVING count(*) > 3
