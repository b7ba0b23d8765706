WITH scored AS (
    SELECT organization_id, date_trunc('quarter', created_at)::DATE AS quarter_start, segment_id,
           segment_label, count(*) AS n_answers, sum(answer)::DOUBLE / count(*) AS score
    FROM valid JOIN units USING (organization_id, segment_id)
    WHERE created_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
)
SELECT organization_id, quarter_start, side,
       row_number() OVER (
           PARTITION BY organization_id, quarter_start, side ORDER BY direction * score, segment_id
       )::INT AS place,
       segment_id, segment_label, n_answers, score
FROM scored, (VALUES ('top', -1), ('bottom', 1)) sides(side, direction)
QUALIFY place <= 3
