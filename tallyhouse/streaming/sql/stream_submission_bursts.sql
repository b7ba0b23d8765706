WITH gaps AS (
    SELECT *, coalesce(submitted_at > lag(submitted_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM invited WHERE submitted = 1 AND survey_id IS NOT NULL
    WINDOW w AS (PARTITION BY organization_id, survey_id ORDER BY submitted_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY organization_id, survey_id ORDER BY submitted_at)
        AS burst
    FROM gaps
)
SELECT organization_id, survey_id, min(submitted_at) AS burst_start,
       max(submitted_at) AS burst_end, count(*) AS n_submitted
FROM numbered GROUP BY organization_id, survey_id, burst
