WITH leaving AS (
    SELECT organization_id FROM asked GROUP BY ALL HAVING max(created_at) < '2024-07-01'
),
stored(item, id, erased) AS (
    SELECT 'questions', id, false FROM questions
    UNION ALL SELECT 'survey_templates', id, false FROM survey_templates
    UNION ALL SELECT 'surveys', id, organization_id IN (FROM leaving) FROM surveys
    UNION ALL SELECT 'segments', id, organization_id IN (FROM leaving) FROM segments
    UNION ALL SELECT 'filters', id, organization_id IN (FROM leaving) FROM filters
    UNION ALL SELECT 'responses', id, organization_id IN (FROM leaving) FROM responses
),
everything AS (
    SELECT item, erased FROM stored
    UNION ALL
    SELECT 'filterships', filter_id IN (SELECT id FROM stored WHERE item = 'filters' AND erased)
        OR source_type = 'Response'
            AND source_id IN (SELECT id FROM stored WHERE item = 'responses' AND erased)
    FROM filterships
    UNION ALL
    SELECT 'report_files', organization_id IN (FROM leaving) FROM tenants, file_headers
)
SELECT name AS item, count(item) AS n_before, count(*) FILTER (erased) AS n_erased,
       n_before - n_erased AS n_after
FROM unnest([
    'questions', 'survey_templates', 'surveys', 'segments', 'filters', 'responses', 'filterships',
    'report_files'
]) items(name)
LEFT JOIN everything ON item = name
GROUP BY name
