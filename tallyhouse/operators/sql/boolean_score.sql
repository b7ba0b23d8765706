SELECT organization_id, survey_id, survey_day,
       count(*) FILTER (answer = 0) AS n_0,
       count(*) FILTER (answer = 1) AS n_1,
       count(*) FILTER (answer IS NULL) AS n_nan
FROM surveyed WHERE type_label = 'Yes/No' GROUP BY ALL
