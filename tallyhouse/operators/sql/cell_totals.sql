SELECT organization_id, survey_id, filter_id, segment_id, n_responses, n_submitted, answer_sum
FROM cells WHERE stage = 'old'
