SELECT organization_id,
       row_number() OVER (PARTITION BY organization_id ORDER BY survey_id, filter_id, segment_id)
           AS row_no,
       prompt, survey_day, filter_label, segment_label,
       avg_score, participation_rate, org_participation_rate
FROM report_rows WHERE stage = 'old'
