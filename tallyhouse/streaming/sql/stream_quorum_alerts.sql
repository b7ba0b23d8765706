SELECT organization_id, survey_id, segment_id, first_value(submitted_at) OVER w AS first_at,
       submitted_at AS quorum_at, response_id AS quorum_response_id
FROM invited
WHERE submitted = 1 AND survey_id IS NOT NULL AND segment_id IS NOT NULL
WINDOW w AS (PARTITION BY organization_id, survey_id, segment_id ORDER BY submitted_at, response_id)
QUALIFY row_number() OVER w = 5
