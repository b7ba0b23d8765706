WITH answers AS (SELECT * FROM valid WHERE created_at IS NOT NULL),
latest AS (
    SELECT segment_id, organization_id, survey_id, survey_day
    FROM answers JOIN units USING (organization_id, segment_id)
    QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY created_at DESC, survey_id DESC) = 1
)
SELECT l.segment_id, l.organization_id, l.survey_id, l.survey_day,
       count(*) FILTER (a.survey_id = l.survey_id) AS n_answers,
       avg(answer) FILTER (a.survey_id = l.survey_id) AS latest_score,
       avg(answer) FILTER (a.survey_id <> l.survey_id) AS earlier_score,
       o.org_score
FROM latest l
JOIN answers a USING (organization_id, segment_id)
JOIN (SELECT survey_id, avg(answer) AS org_score FROM answers GROUP BY ALL) o
    ON o.survey_id = l.survey_id
GROUP BY ALL
