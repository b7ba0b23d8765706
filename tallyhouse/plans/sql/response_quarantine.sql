WITH checked AS (
    SELECT r.id, r.organization_id, r.question_response_integer AS answer, [
        if(r.organization_id IS NULL, 'no_organization', NULL),
        if(a.survey_id IS NULL, 'bad_survey', NULL),
        if(r.segment_id IS NOT NULL AND u.segment_id IS NULL, 'bad_segment', NULL),
        if(type_label = 'Scale' AND answer NOT BETWEEN 1 AND 10, 'answer_out_of_range', NULL),
        if(type_label = 'Yes/No' AND answer NOT IN (0, 1), 'answer_out_of_range', NULL),
        if(type_label IN ('Scale', 'Yes/No') AND submitted_at IS NOT NULL AND answer IS NULL,
           'blank_submission', NULL),
        if(answer IS NOT NULL AND submitted_at IS NULL, 'unsubmitted_answer', NULL),
        if(submitted_at < created_at, 'submitted_early', NULL)
    ] AS reasons
    FROM responses r
    LEFT JOIN asked a ON a.organization_id = r.organization_id AND a.survey_id = r.survey_id
    LEFT JOIN units u ON u.organization_id = r.organization_id AND u.segment_id = r.segment_id
)
SELECT * FROM (SELECT id AS response_id, unnest(reasons) AS reason, organization_id FROM checked)
WHERE reason IS NOT NULL
