SELECT organization_id, survey_id, filter_id, segment_id, type_label, n_responses, n_submitted,
       answer_sum, participation_rate, cell_score
FROM cells WHERE stage = 'old'
