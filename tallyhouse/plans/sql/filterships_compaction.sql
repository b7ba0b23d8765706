SELECT source_id, source_type, filter_id, organization_id, count(*) AS n_copies
FROM filterships JOIN filters ON filters.id = filter_id
WHERE source_id IS NOT NULL AND source_type IS NOT NULL
GROUP BY ALL
