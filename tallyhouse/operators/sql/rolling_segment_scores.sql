WITH answers AS (
    SELECT * FROM valid JOIN units USING (organization_id, segment_id) WHERE survey_day IS NOT NULL
)
SELECT d.segment_id, d.survey_day, a.organization_id,
       avg(answer) FILTER (a.survey_day = d.survey_day) AS day_score,
       count(*) AS n_rolling, avg(answer) AS rolling_score
FROM (SELECT DISTINCT segment_id, survey_day FROM answers) d
JOIN answers a
    ON a.segment_id = d.segment_id AND a.survey_day BETWEEN d.survey_day - 90 AND d.survey_day
GROUP BY ALL
