SELECT organization_id, day::INT AS days_after, count(*) AS n_responses,
       count(*) FILTER (submitted_at <= created_at + to_days(day::INT)) AS n_submitted,
       n_submitted / n_responses AS participation_rate
FROM dated, range(1, 15) days(day)
GROUP BY organization_id, day
