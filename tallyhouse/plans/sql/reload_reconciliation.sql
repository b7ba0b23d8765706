WITH classed AS (
    SELECT l.organization_id, l.survey_id, CASE
        WHEN s.id IS NULL THEN 'unknown'
        WHEN s.organization_id IS DISTINCT FROM l.organization_id
          OR s.survey_id IS DISTINCT FROM l.survey_id
          OR s.segment_id IS DISTINCT FROM l.segment_id THEN 'moved'
        WHEN s.submitted_at IS NOT NULL AND l.submitted_at IS NULL THEN 'lost'
        WHEN s.submitted_at IS NULL AND l.submitted_at IS NOT NULL THEN 'gained'
        WHEN s.question_response_integer IS DISTINCT FROM l.question_response_integer
            THEN 'reanswered'
        WHEN s.submitted_at <> l.submitted_at THEN 'retimed'
        ELSE 'same'
    END AS kind
    FROM response_reloads l LEFT JOIN responses s ON s.id = l.id
)
SELECT organization_id, survey_id, count(*) AS n_reloaded,
       count(*) FILTER (kind = 'unknown') AS n_unknown,
       count(*) FILTER (kind = 'moved') AS n_moved,
       count(*) FILTER (kind = 'lost') AS n_lost,
       count(*) FILTER (kind = 'gained') AS n_gained,
       count(*) FILTER (kind = 'reanswered') AS n_reanswered,
       count(*) FILTER (kind = 'retimed') AS n_retimed,
       count(*) FILTER (kind = 'same') AS n_same
FROM classed GROUP BY ALL
