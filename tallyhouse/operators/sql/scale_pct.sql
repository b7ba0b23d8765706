SELECT organization_id, survey_id, survey_day,
       count(*) FILTER (answer = 1) / count(*) AS share_1,
       count(*) FILTER (answer = 2) / count(*) AS share_2,
       count(*) FILTER (answer = 3) / count(*) AS share_3,
       count(*) FILTER (answer = 4) / count(*) AS share_4,
       count(*) FILTER (answer = 5) / count(*) AS share_5,
       count(*) FILTER (answer = 6) / count(*) AS share_6,
       count(*) FILTER (answer = 7) / count(*) AS share_7,
       count(*) FILTER (answer = 8) / count(*) AS share_8,
       count(*) FILTER (answer = 9) / count(*) AS share_9,
       count(*) FILTER (answer = 10) / count(*) AS share_10,
       count(*) FILTER (answer IS NULL) / count(*) AS share_nan
FROM surveyed WHERE type_label = 'Scale' GROUP BY ALL
