-- Terms that the SQL definitions share. Each definition runs with these in scope.
WITH asked AS (
    SELECT s.organization_id, s.id AS survey_id, s.created_at, s.created_at::DATE AS survey_day,
           q.id AS question_id, q.prompt, q.type AS question_type,
           CASE q.type
               WHEN 'Question::ScaleQuestion' THEN 'Scale'
               WHEN 'Question::BooleanQuestion' THEN 'Yes/No'
               WHEN 'Question::TextQuestion' THEN 'Text'
           END AS type_label
    FROM surveys s
    LEFT JOIN survey_templates t ON t.id = s.survey_template_id
    LEFT JOIN questions q ON q.id = t.question_id
    WHERE s.organization_id IS NOT NULL
),
units AS (
    SELECT organization_id, id AS segment_id, label AS segment_label
    FROM segments WHERE organization_id IS NOT NULL
),
tags AS (
    SELECT organization_id, id AS filter_id, label AS filter_label
    FROM filters WHERE organization_id IS NOT NULL
),
links AS (
    SELECT organization_id, source_id AS response_id, filter_id, filter_label
    FROM filterships JOIN tags USING (filter_id) WHERE source_type = 'Response'
),
last_changes AS (
    SELECT * FROM response_changes
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY change_id DESC) = 1
),
updated_responses AS (
    SELECT id, organization_id, survey_id, segment_id, question_response_integer, submitted_at,
           NULL::BIGINT AS last_change_id
    FROM responses WHERE id NOT IN (SELECT response_id FROM last_changes)
    UNION ALL
    SELECT response_id, organization_id, survey_id, segment_id, question_response_integer,
           submitted_at, change_id
    FROM last_changes WHERE op <> 'delete'
),
past_responses AS (
    SELECT r.id, r.organization_id, survey_id, segment_id,
           if(submitted_at > moment, NULL, question_response_integer) AS question_response_integer,
           if(submitted_at > moment, NULL, submitted_at) AS submitted_at
    FROM responses r
    JOIN surveys s ON s.id = survey_id
    JOIN (SELECT max(submitted_at) - INTERVAL 7 DAY AS moment FROM responses)
        ON created_at <= moment
),
-- The responses as stored ('old'), after the change log ('new') and a week earlier ('past').
staged AS NOT MATERIALIZED (
    SELECT stage, id AS response_id, organization_id, survey_id, segment_id, submitted_at,
           question_response_integer AS answer, (submitted_at IS NOT NULL)::INT AS submitted
    FROM (
        SELECT 'old' AS stage, * FROM responses
        UNION ALL BY NAME
        SELECT 'new' AS stage, * FROM updated_responses
        UNION ALL BY NAME
        SELECT 'past' AS stage, * FROM past_responses
    )
    WHERE organization_id IS NOT NULL
),
invited AS (
    SELECT id AS response_id, organization_id, survey_id, segment_id, submitted_at,
           question_response_integer AS answer, (submitted_at IS NOT NULL)::INT AS submitted
    FROM responses WHERE organization_id IS NOT NULL
),
surveyed AS (SELECT * FROM invited JOIN asked USING (organization_id, survey_id)),
dated AS (SELECT * FROM surveyed WHERE created_at IS NOT NULL),
valid AS (
    SELECT * FROM surveyed WHERE type_label = 'Scale' AND submitted = 1 AND answer BETWEEN 1 AND 10
),
bucketed AS (
    SELECT *, CASE
        WHEN answer IS NULL THEN 'nan'
        WHEN type_label = 'Scale' AND answer BETWEEN 1 AND 10 THEN answer::VARCHAR
        WHEN type_label = 'Yes/No' AND answer BETWEEN 0 AND 1 THEN answer::VARCHAR
        ELSE 'other'
    END AS bucket
    FROM surveyed WHERE type_label IN ('Scale', 'Yes/No')
),
carried AS (
    SELECT * FROM invited JOIN (SELECT DISTINCT * FROM links) USING (organization_id, response_id)
),
survey_sums AS NOT MATERIALIZED (
    SELECT stage, organization_id, survey_id, count(*) AS n_responses,
           sum(submitted)::BIGINT AS n_submitted, coalesce(sum(answer), 0)::BIGINT AS answer_sum,
           sum(submitted)::DOUBLE / count(*) AS participation_rate
    FROM staged WHERE survey_id IS NOT NULL GROUP BY ALL
),
cell_links AS NOT MATERIALIZED (
    SELECT r.*, filter_id, filter_label, segment_label, prompt, survey_day, type_label
    FROM staged r
    JOIN links l USING (response_id)
    JOIN units u USING (segment_id)
    JOIN asked a USING (survey_id)
    WHERE filter_label IS NOT NULL AND segment_label IS NOT NULL AND created_at IS NOT NULL
      AND prompt IS NOT NULL AND question_type IS NOT NULL
      -- One tenant throughout. As equalities, these would invite joins on the tenant alone.
      AND least(r.organization_id, l.organization_id, u.organization_id, a.organization_id)
        = greatest(r.organization_id, l.organization_id, u.organization_id, a.organization_id)
),
cell_sums AS NOT MATERIALIZED (
    SELECT stage, organization_id, survey_id, filter_id, segment_id, prompt, survey_day,
           filter_label, segment_label, type_label, count(DISTINCT response_id) AS n_responses,
           sum(submitted)::BIGINT AS n_submitted, coalesce(sum(answer), 0)::BIGINT AS answer_sum
    FROM cell_links GROUP BY ALL
),
cells AS NOT MATERIALIZED (
    SELECT *, n_submitted / n_responses AS participation_rate, CASE
        WHEN type_label IS DISTINCT FROM 'Scale' THEN NULL
        WHEN n_submitted > 0 THEN answer_sum / n_submitted
        WHEN answer_sum > 0 THEN 'inf'::DOUBLE
        WHEN answer_sum < 0 THEN '-inf'::DOUBLE
    END AS cell_score
    FROM cell_sums
),
report_rows AS (
    SELECT stage, organization_id, survey_id, filter_id, segment_id, prompt, survey_day,
           filter_label, segment_label,
           CASE WHEN type_label = 'Scale' THEN nullif(
               avg(cell_score) OVER same_labels, 'nan'::DOUBLE
           ) END AS avg_score,
           c.participation_rate, s.participation_rate AS org_participation_rate
    FROM cells c JOIN survey_sums s USING (stage, organization_id, survey_id)
    WINDOW same_labels AS (PARTITION BY stage, organization_id, segment_label, filter_label)
),
-- One row per record of the report files, with the sum of its finite numbers.
file_records AS NOT MATERIALIZED (
    SELECT stage, organization_id, 'segment_report' AS file_name,
           if(isfinite(avg_score), avg_score, 0)
               + participation_rate + org_participation_rate AS numbers,
           isinf(avg_score) AS is_infinite
    FROM report_rows
    UNION ALL
    SELECT stage, organization_id, if(type_label = 'Scale', 'scale', 'boolean') || suffix,
           count(*) FILTER (
               answer IS NULL OR if(type_label = 'Scale', answer BETWEEN 1 AND 10, answer IN (0, 1))
           ) / if(suffix = '_pct', count(*), 1),
           false
    FROM staged JOIN asked USING (organization_id, survey_id), unnest(['_score', '_pct']) f(suffix)
    WHERE type_label IN ('Scale', 'Yes/No')
    GROUP BY stage, organization_id, survey_id, type_label, suffix
),
answer_lists AS (
    SELECT stage, organization_id, survey_id, survey_day, count(*) AS n, list(answer) AS answers,
           if(type_label = 'Scale', 'scale', 'boolean') AS kind,
           if(type_label = 'Scale', range(1, 11), [0, 1]) || [NULL] AS buckets
    FROM staged JOIN asked USING (organization_id, survey_id)
    WHERE type_label IN ('Scale', 'Yes/No')
    GROUP BY stage, organization_id, survey_id, survey_day, type_label
),
-- The same records with their position and all their fields.
file_contents AS (
    SELECT *, row_number() OVER (
        PARTITION BY stage, organization_id, file_name ORDER BY survey_id, filter_id, segment_id
    ) AS row_no
    FROM (
        SELECT stage, organization_id, survey_id, filter_id, segment_id,
               'segment_report' AS file_name,
               [prompt, survey_day::VARCHAR, filter_label, segment_label] AS texts,
               [avg_score, participation_rate, org_participation_rate] AS numbers
        FROM report_rows
        UNION ALL
        SELECT stage, organization_id, survey_id, NULL, NULL, kind || suffix, [survey_day::VARCHAR],
               list_transform(buckets, lambda b:
                   len(list_filter(answers, lambda a: a IS NOT DISTINCT FROM b))
                   / if(suffix = '_pct', n, 1))
        FROM answer_lists, unnest(['_score', '_pct']) f(suffix)
    )
),
file_headers (file_name, header) AS (
    VALUES
        ('segment_report', 'Question,Date Asked,Filter,Segment,Avg Score by Segment&Filter,'
            || 'Participation rate,Org Avg Participation Rate'),
        ('boolean_score', 'date,0,1,nan'),
        ('boolean_pct', 'date,0,1,nan'),
        ('scale_score', 'date,1,2,3,4,5,6,7,8,9,10,nan'),
        ('scale_pct', 'date,1,2,3,4,5,6,7,8,9,10,nan')
),
current_tenants AS (
    SELECT organization_id FROM asked UNION SELECT organization_id FROM staged WHERE stage = 'new'
),
tenants AS (SELECT organization_id FROM asked UNION SELECT organization_id FROM invited)
