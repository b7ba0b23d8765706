WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY response_id, filter_id) = 1 AS is_first
    FROM cell_links WHERE stage = 'old'
)
SELECT organization_id, survey_id, filter_id, segment_id,
       count(*) AS n_links, count(DISTINCT response_id) AS n_responses,
       sum(submitted) / count(DISTINCT response_id) AS reported_rate,
       avg(submitted) FILTER (is_first) AS corrected_rate,
       coalesce(sum(answer), 0)::BIGINT AS reported_answer_sum,
       coalesce(sum(answer) FILTER (is_first), 0)::BIGINT AS corrected_answer_sum
FROM numbered GROUP BY ALL HAVING n_links > n_responses
