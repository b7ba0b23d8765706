WITH active AS (
    SELECT DISTINCT organization_id, date_trunc('month', created_at)::DATE AS month_start
    FROM asked WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT organization_id, min(month_start) AS cohort_month, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM active), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM active GROUP BY organization_id
)
SELECT cohort_month, date_diff('month', cohort_month, c.month_start)::INT AS months_after,
       count(*) AS cohort_size, count(a.organization_id) AS n_active,
       count(a.organization_id) / count(*) AS retention
FROM calendar c
LEFT JOIN active a ON a.organization_id = c.organization_id AND a.month_start = c.month_start
GROUP BY ALL
