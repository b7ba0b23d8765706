SELECT organization_id, response_id, survey_id, segment_id, filter_id, answer, submitted,
       segment_label, filter_label, prompt, question_type, survey_day
FROM invited
JOIN links USING (organization_id, response_id)
LEFT JOIN units USING (organization_id, segment_id)
LEFT JOIN asked USING (organization_id, survey_id)
