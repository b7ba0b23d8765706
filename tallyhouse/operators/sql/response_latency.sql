WITH delays AS (
    SELECT *, floor((epoch_us(submitted_at) - epoch_us(created_at)) / 1e6)::BIGINT AS delay
    FROM dated WHERE submitted = 1
),
listed AS (
    SELECT survey_id, organization_id, count(*) AS n_submitted,
           count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 604800) AS n_late,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS ordered
    FROM delays GROUP BY ALL
)
SELECT * EXCLUDE (ordered), ordered[(len(ordered) + 1) // 2] AS p50_seconds,
       ordered[(9 * len(ordered) + 9) // 10] AS p90_seconds, ordered[-1] AS max_seconds
FROM listed
