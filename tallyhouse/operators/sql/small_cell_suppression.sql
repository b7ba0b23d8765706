WITH once AS (
    SELECT DISTINCT *,
           if(type_label = 'Scale' AND submitted = 1 AND answer BETWEEN 1 AND 10, answer, NULL)
               AS rating
    FROM cell_links WHERE stage = 'old'
)
SELECT organization_id, survey_id, filter_id, segment_id, count(*) AS n_responses,
       sum(submitted) < 5 AS suppressed,
       CASE WHEN sum(submitted) >= 5 THEN avg(submitted) END AS participation_rate,
       CASE WHEN count(rating) >= 5 THEN avg(rating) END AS score
FROM once GROUP BY ALL
