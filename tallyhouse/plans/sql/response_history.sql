WITH steps AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY response_id ORDER BY change_id NULLS FIRST)
        AS valid_to
    FROM (
        SELECT * EXCLUDE (id), id AS response_id FROM responses
        UNION ALL BY NAME
        SELECT DISTINCT * FROM response_changes
    )
)
SELECT response_id,
       row_number() OVER (PARTITION BY response_id ORDER BY change_id NULLS FIRST)::INT AS version,
       organization_id, survey_id, segment_id, question_response_integer AS answer, submitted_at,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM steps WHERE op IS DISTINCT FROM 'delete'
