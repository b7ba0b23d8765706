WITH pointers (reference, source, target, foreign_tenant) AS (
    SELECT 'survey_templates.question_id', t.question_id, q.id, false
    FROM survey_templates t LEFT JOIN questions q ON q.id = t.question_id
    UNION ALL
    SELECT 'surveys.survey_template_id', s.survey_template_id, t.id, false
    FROM surveys s LEFT JOIN survey_templates t ON t.id = s.survey_template_id
    UNION ALL
    SELECT 'responses.survey_id', r.survey_id, s.id,
           coalesce(r.organization_id <> s.organization_id, true)
    FROM responses r LEFT JOIN surveys s ON s.id = r.survey_id
    UNION ALL
    SELECT 'responses.segment_id', r.segment_id, g.id,
           coalesce(r.organization_id <> g.organization_id, true)
    FROM responses r LEFT JOIN segments g ON g.id = r.segment_id
    UNION ALL
    SELECT 'filterships.source_id', l.source_id, r.id, false
    FROM filterships l LEFT JOIN responses r ON r.id = l.source_id WHERE source_type = 'Response'
    UNION ALL
    SELECT 'filterships.filter_id', l.filter_id, f.id,
           r.id IS NOT NULL AND coalesce(r.organization_id <> f.organization_id, true)
    FROM filterships l
    LEFT JOIN filters f ON f.id = l.filter_id
    LEFT JOIN responses r ON r.id = l.source_id
    WHERE source_type = 'Response'
)
SELECT reference, count(foreign_tenant) AS n_rows,
       count(foreign_tenant) - count(source) AS n_null,
       count(source) - count(target) AS n_dangling,
       count(target) FILTER (foreign_tenant) AS n_foreign,
       count(target) FILTER (NOT foreign_tenant) AS n_ok
FROM unnest([
    'survey_templates.question_id', 'surveys.survey_template_id', 'responses.survey_id',
    'responses.segment_id', 'filterships.source_id', 'filterships.filter_id'
]) n(reference)
LEFT JOIN pointers USING (reference)
GROUP BY reference
