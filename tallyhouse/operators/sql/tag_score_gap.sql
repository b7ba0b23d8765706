WITH sides AS (
    SELECT t.filter_id, t.organization_id,
           if(c.response_id IS NULL, NULL, v.answer) AS tagged,
           if(c.response_id IS NULL, v.answer, NULL) AS other
    FROM tags t
    JOIN valid v USING (organization_id)
    LEFT JOIN carried c ON c.response_id = v.response_id AND c.filter_id = t.filter_id
)
SELECT filter_id, organization_id, count(tagged) AS n_tagged, avg(tagged) AS tagged_score,
       count(other) AS n_other, avg(other) AS other_score,
       (avg(tagged) - avg(other)) / nullif(
           sqrt(var_samp(tagged) / count(tagged) + var_samp(other) / count(other)), 0
       ) AS t_value
FROM sides GROUP BY filter_id, organization_id HAVING count(tagged) > 0
