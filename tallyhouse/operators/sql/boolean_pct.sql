SELECT organization_id, survey_id, survey_day,
       count(*) FILTER (answer = 0) / count(*) AS share_0,
       count(*) FILTER (answer = 1) / count(*) AS share_1,
       count(*) FILTER (answer IS NULL) / count(*) AS share_nan
FROM surveyed WHERE type_label = 'Yes/No' GROUP BY ALL
