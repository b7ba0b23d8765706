WITH parts AS (
    SELECT organization_id, date_trunc('quarter', created_at)::DATE AS quarter_start, segment_id,
           count(*) AS n, avg(answer) AS m
    FROM valid WHERE created_at IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY organization_id, quarter_start) AS w FROM parts),
earlier AS (
    SELECT * REPLACE ((quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start) FROM shares
),
paired AS (
    SELECT coalesce(a.organization_id, b.organization_id) AS organization_id,
           coalesce(a.quarter_start, b.quarter_start) AS quarter_start,
           coalesce(a.w, 0) AS w0, coalesce(b.w, 0) AS w1,
           coalesce(a.m, b.m) AS m0, coalesce(b.m, a.m) AS m1
    FROM earlier a FULL JOIN shares b
        ON a.organization_id = b.organization_id AND a.quarter_start = b.quarter_start
        AND a.segment_id IS NOT DISTINCT FROM b.segment_id
),
effects AS (
    SELECT organization_id, quarter_start, sum(w1 * m1) AS score, sum(w0 * m0) AS previous_score,
           sum((w0 + w1) / 2 * (m1 - m0)) AS inside, sum((w1 - w0) * (m0 + m1) / 2) AS mix
    FROM paired GROUP BY ALL HAVING sum(w0) > 0 AND sum(w1) > 0
)
SELECT organization_id, quarter_start, score, previous_score,
       if(abs(inside) <= 1e-9, 0, inside) AS within_effect,
       if(abs(mix) <= 1e-9, 0, mix) AS mix_effect
FROM effects
