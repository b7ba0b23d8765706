SELECT organization_id, survey_id, count(*) AS n_responses, count(submitted_at) AS n_submitted,
       avg(submitted) AS participation_rate, max(submitted_at) AS last_submitted_at
FROM invited WHERE survey_id IS NOT NULL GROUP BY ALL
