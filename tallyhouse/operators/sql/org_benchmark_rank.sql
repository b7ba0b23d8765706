WITH scored AS (
    SELECT organization_id, question_id, count(*) AS n_answers,
           sum(answer)::DOUBLE / count(*) AS score
    FROM valid GROUP BY ALL HAVING count(*) >= 5
)
SELECT s.organization_id, s.question_id, s.n_answers, s.score,
       count(p.score) AS n_peers, avg(p.score) AS peer_score,
       avg((sign(s.score - p.score) + 1) / 2) AS standing
FROM scored s
LEFT JOIN scored p ON p.question_id = s.question_id AND p.organization_id <> s.organization_id
GROUP BY ALL
