SELECT survey_id, organization_id, prompt, question_type, type_label, survey_day FROM asked
