WITH counted (table_name, column_name, n_rows, n_known, n_distinct) AS (
    SELECT 'questions', 'id', count(*), count(id), count(DISTINCT id) FROM questions
    UNION ALL
    SELECT 'questions', 'prompt', count(*), count(prompt), count(DISTINCT prompt) FROM questions
    UNION ALL
    SELECT 'questions', 'type', count(*), count(type), count(DISTINCT type) FROM questions
    UNION ALL
    SELECT 'survey_templates', 'id', count(*), count(id), count(DISTINCT id) FROM survey_templates
    UNION ALL
    SELECT 'survey_templates', 'question_id',
           count(*), count(question_id), count(DISTINCT question_id)
    FROM survey_templates
    UNION ALL
    SELECT 'surveys', 'id', count(*), count(id), count(DISTINCT id) FROM surveys
    UNION ALL
    SELECT 'surveys', 'organization_id',
           count(*), count(organization_id), count(DISTINCT organization_id)
    FROM surveys
    UNION ALL
    SELECT 'surveys', 'survey_template_id',
           count(*), count(survey_template_id), count(DISTINCT survey_template_id)
    FROM surveys
    UNION ALL
    SELECT 'surveys', 'created_at',
           count(*), count(created_at), count(DISTINCT created_at)
    FROM surveys
    UNION ALL
    SELECT 'segments', 'id', count(*), count(id), count(DISTINCT id) FROM segments
    UNION ALL
    SELECT 'segments', 'organization_id',
           count(*), count(organization_id), count(DISTINCT organization_id)
    FROM segments
    UNION ALL
    SELECT 'segments', 'label', count(*), count(label), count(DISTINCT label) FROM segments
    UNION ALL
    SELECT 'filters', 'id', count(*), count(id), count(DISTINCT id) FROM filters
    UNION ALL
    SELECT 'filters', 'organization_id',
           count(*), count(organization_id), count(DISTINCT organization_id)
    FROM filters
    UNION ALL
    SELECT 'filters', 'label', count(*), count(label), count(DISTINCT label) FROM filters
    UNION ALL
    SELECT 'responses', 'id', count(*), count(id), count(DISTINCT id) FROM responses
    UNION ALL
    SELECT 'responses', 'organization_id',
           count(*), count(organization_id), count(DISTINCT organization_id)
    FROM responses
    UNION ALL
    SELECT 'responses', 'survey_id',
           count(*), count(survey_id), count(DISTINCT survey_id)
    FROM responses
    UNION ALL
    SELECT 'responses', 'segment_id',
           count(*), count(segment_id), count(DISTINCT segment_id)
    FROM responses
    UNION ALL
    SELECT 'responses', 'question_response_integer',
           count(*), count(question_response_integer), count(DISTINCT question_response_integer)
    FROM responses
    UNION ALL
    SELECT 'responses', 'submitted_at',
           count(*), count(submitted_at), count(DISTINCT submitted_at)
    FROM responses
    UNION ALL
    SELECT 'filterships', 'source_id',
           count(*), count(source_id), count(DISTINCT source_id)
    FROM filterships
    UNION ALL
    SELECT 'filterships', 'source_type',
           count(*), count(source_type), count(DISTINCT source_type)
    FROM filterships
    UNION ALL
    SELECT 'filterships', 'filter_id',
           count(*), count(filter_id), count(DISTINCT filter_id)
    FROM filterships
)
SELECT table_name, column_name, n_rows, n_rows - n_known AS n_null, n_distinct FROM counted
