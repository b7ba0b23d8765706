WITH RECURSIVE sizes AS (
    SELECT filter_id, organization_id, count(*) AS n_responses FROM carried GROUP BY ALL
),
edges AS (
    SELECT a.filter_id AS source, b.filter_id AS target
    FROM carried a
    JOIN carried b USING (response_id)
    JOIN sizes x ON x.filter_id = a.filter_id
    JOIN sizes y ON y.filter_id = b.filter_id
    GROUP BY a.filter_id, b.filter_id, x.n_responses, y.n_responses
    HAVING 2 * count(*) >= x.n_responses + y.n_responses - count(*)
),
reach (filter_id, reached) AS (
    SELECT filter_id, filter_id FROM sizes
    UNION
    SELECT filter_id, target FROM reach JOIN edges ON source = reached
)
SELECT filter_id, organization_id, n_responses, min(reached) AS group_id, count(*) AS group_size
FROM sizes JOIN reach USING (filter_id) GROUP BY ALL
