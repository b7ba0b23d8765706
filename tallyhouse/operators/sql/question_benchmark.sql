WITH scored AS (
    SELECT organization_id, question_id, count(*) AS n, avg(answer) AS score
    FROM valid GROUP BY ALL HAVING count(*) >= 5
)
SELECT question_id, count(*) AS n_organizations, sum(n)::BIGINT AS n_answers,
       avg(score) AS mean_score, quantile_cont(score, 0.25) AS p25,
       quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75
FROM scored GROUP BY question_id
