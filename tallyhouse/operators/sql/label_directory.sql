SELECT 'segment' AS kind, segment_id AS id, organization_id, segment_label AS label,
       count(response_id) AS n_responses, count(DISTINCT survey_id) AS n_surveys,
       max(submitted_at) AS last_submitted_at
FROM units LEFT JOIN invited USING (organization_id, segment_id) GROUP BY ALL
UNION ALL
SELECT 'filter', filter_id, organization_id, tags.filter_label,
       count(response_id), count(DISTINCT survey_id), max(submitted_at)
FROM tags LEFT JOIN carried USING (organization_id, filter_id) GROUP BY ALL
