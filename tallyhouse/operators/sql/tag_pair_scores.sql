SELECT a.filter_id AS filter_a, b.filter_id AS filter_b, a.organization_id,
       count(*) AS n_responses, avg(a.submitted) AS participation_rate,
       count(v.answer) AS n_answers, avg(v.answer) AS score
FROM carried a
JOIN carried b ON a.response_id = b.response_id AND a.filter_id < b.filter_id
LEFT JOIN valid v ON v.response_id = a.response_id
GROUP BY ALL
