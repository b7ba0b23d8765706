WITH RECURSIVE subsets AS (
    SELECT organization_id, response_id, submitted, [filter_id] AS filter_ids FROM carried
    UNION ALL
    SELECT s.organization_id, s.response_id, s.submitted, list_append(filter_ids, c.filter_id)
    FROM subsets s JOIN carried c ON c.response_id = s.response_id
    WHERE c.filter_id > filter_ids[-1] AND len(filter_ids) < 4
),
tagged AS (SELECT organization_id, count(DISTINCT response_id) AS n FROM carried GROUP BY ALL)
SELECT organization_id, filter_ids, count(*) AS n_responses, count(*) / n AS support,
       avg(submitted) AS participation_rate
FROM subsets JOIN tagged USING (organization_id)
WHERE len(filter_ids) > 1
GROUP BY organization_id, filter_ids, n HAVING count(*) >= 5 AND 20 * count(*) >= n
