SELECT survey_id, bucket, organization_id, type_label, count(*) AS n_answers
FROM bucketed GROUP BY ALL
