WITH scored AS (
    SELECT segment_id, question_id, sum(answer)::DOUBLE / count(*) AS score
    FROM valid JOIN units USING (organization_id, segment_id) GROUP BY ALL
)
SELECT a.question_id AS question_a, b.question_id AS question_b, count(*) AS n_segments, CASE
    WHEN count(DISTINCT a.score) = 1 OR count(DISTINCT b.score) = 1 THEN NULL
    WHEN abs(corr(a.score, b.score)) <= 1e-9 THEN 0
    ELSE corr(a.score, b.score)
END AS correlation
FROM scored a JOIN scored b ON a.segment_id = b.segment_id AND a.question_id < b.question_id
GROUP BY ALL HAVING count(*) >= 10
