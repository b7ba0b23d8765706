SELECT organization_id, survey_id, coalesce(listed::VARCHAR, 'nan') AS bucket, survey_day,
       count(*) FILTER (answer IS NOT DISTINCT FROM listed) AS n_answers,
       count(*) FILTER (answer IS NOT DISTINCT FROM listed) / count(*) AS share
FROM surveyed, unnest([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, NULL]) v(listed)
GROUP BY organization_id, survey_id, survey_day, listed
