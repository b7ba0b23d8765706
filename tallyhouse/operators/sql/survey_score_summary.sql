WITH answers AS (SELECT *, count(*) OVER (PARTITION BY survey_id, answer) AS n_same FROM valid)
SELECT survey_id, organization_id, count(*) AS n_answers, avg(answer) AS mean_score,
       median(answer::DOUBLE) AS median_score,
       first(answer ORDER BY n_same DESC, answer) AS mode_score,
       stddev_samp(answer) AS score_stddev,
       (count(*) FILTER (answer >= 9) - count(*) FILTER (answer <= 6)) / count(*) AS net_score
FROM answers GROUP BY ALL
