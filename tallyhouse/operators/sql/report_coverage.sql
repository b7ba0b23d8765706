WITH classed AS (
    SELECT organization_id, CASE
        WHEN created_at IS NULL OR prompt IS NULL OR question_type IS NULL THEN 'survey'
        WHEN segment_label IS NULL THEN 'segment'
        WHEN response_id NOT IN (SELECT response_id FROM carried WHERE filter_label IS NOT NULL)
            THEN 'tag'
    END AS lacks
    FROM invited
    LEFT JOIN asked USING (organization_id, survey_id)
    LEFT JOIN units USING (organization_id, segment_id)
)
SELECT organization_id, count(*) AS n_responses,
       count(*) FILTER (lacks = 'survey') AS n_no_survey,
       count(*) FILTER (lacks = 'segment') AS n_no_segment,
       count(*) FILTER (lacks = 'tag') AS n_no_tag,
       count(*) FILTER (lacks IS NULL) AS n_reported,
       count(*) FILTER (lacks IS NULL) / count(*) AS coverage
FROM classed GROUP BY organization_id
