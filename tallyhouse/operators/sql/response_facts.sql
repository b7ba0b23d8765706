SELECT response_id, organization_id, survey_id, segment_id, answer, submitted,
       type_label, survey_day
FROM invited LEFT JOIN asked USING (organization_id, survey_id)
