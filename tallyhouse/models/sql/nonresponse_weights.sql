WITH RECURSIVE answered AS (
    SELECT organization_id, survey_id, segment_id, count(*) AS n_answers, avg(answer) AS score
    FROM valid WHERE segment_id IS NOT NULL GROUP BY ALL
),
counted AS (
    SELECT * FROM invited
    SEMI JOIN answered a USING (organization_id, survey_id)
    SEMI JOIN answered b USING (organization_id, segment_id)
),
raked AS (
    SELECT organization_id, survey_id, segment_id, n_answers, score, survey_target, segment_target,
           1::DOUBLE AS weight, 0 AS step
    FROM answered
    JOIN (SELECT organization_id, survey_id, count(*) AS survey_target FROM counted GROUP BY ALL)
        USING (organization_id, survey_id)
    JOIN (SELECT organization_id, segment_id, count(*) AS segment_target FROM counted GROUP BY ALL)
        USING (organization_id, segment_id)
    UNION ALL
    SELECT * EXCLUDE (weight, step),
           weight * if(step % 2 = 0, survey_target, segment_target) / sum(weight * n_answers) OVER (
               PARTITION BY organization_id, if(step % 2 = 0, survey_id, segment_id)
           ),
           step + 1
    FROM raked WHERE step < 20
)
SELECT organization_id, survey_id, segment_id, n_answers, score, weight FROM raked WHERE step = 20
