WITH months AS (
    SELECT d.organization_id, date_trunc('month', d.created_at)::DATE AS month_start,
           count(DISTINCT d.survey_id) AS n_surveys, count(*) AS n_responses,
           avg(d.submitted) AS participation_rate, avg(v.answer) AS score
    FROM dated d LEFT JOIN valid v USING (response_id) GROUP BY ALL
),
calendar AS (
    SELECT organization_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM months GROUP BY organization_id
)
SELECT organization_id, month_start, coalesce(n_surveys, 0) AS n_surveys,
       coalesce(n_responses, 0) AS n_responses, participation_rate, score,
       lag(score) OVER (PARTITION BY organization_id ORDER BY month_start) AS previous_score
FROM calendar LEFT JOIN months USING (organization_id, month_start)
