WITH askings AS (
    SELECT survey_id, organization_id, question_id, created_at, survey_day,
           count(*) AS n_answers, sum(answer)::DOUBLE / count(*) AS score
    FROM valid WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT survey_id, organization_id, question_id, n_answers, score,
       lag(survey_id) OVER w AS previous_survey_id,
       (survey_day - lag(survey_day) OVER w)::INT AS days_since,
       score - lag(score) OVER w AS score_change
FROM askings
WINDOW w AS (PARTITION BY organization_id, question_id ORDER BY created_at, survey_id)
