SELECT organization_id, survey_id, survey_day,
       count(*) FILTER (answer = 1) AS n_1,
       count(*) FILTER (answer = 2) AS n_2,
       count(*) FILTER (answer = 3) AS n_3,
       count(*) FILTER (answer = 4) AS n_4,
       count(*) FILTER (answer = 5) AS n_5,
       count(*) FILTER (answer = 6) AS n_6,
       count(*) FILTER (answer = 7) AS n_7,
       count(*) FILTER (answer = 8) AS n_8,
       count(*) FILTER (answer = 9) AS n_9,
       count(*) FILTER (answer = 10) AS n_10,
       count(*) FILTER (answer IS NULL) AS n_nan
FROM surveyed WHERE type_label = 'Scale' GROUP BY ALL
