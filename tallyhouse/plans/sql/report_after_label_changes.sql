WITH labels AS (
    SELECT * FROM (
        SELECT 'segment' AS kind, id, organization_id, label, NULL AS change_id, '' AS op
        FROM segments
        UNION ALL
        SELECT 'segment', segment_id, organization_id, label, change_id, op FROM segment_changes
        UNION ALL
        SELECT 'filter', id, organization_id, label, NULL, '' FROM filters
        UNION ALL
        SELECT 'filter', filter_id, organization_id, label, change_id, op FROM filter_changes
    )
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY change_id DESC NULLS LAST) = 1
        AND op <> 'delete' AND label IS NOT NULL AND organization_id IS NOT NULL
),
remaining_links AS (
    SELECT * FROM (
        SELECT * FROM filterships
        UNION ALL BY NAME
        SELECT DISTINCT * FROM filtership_changes WHERE op <> 'delete'
    ) l
    WHERE source_type = 'Response' AND NOT EXISTS (
        FROM filtership_changes d
        WHERE d.op = 'delete' AND d.source_id = l.source_id AND d.source_type = l.source_type
          AND d.filter_id = l.filter_id AND coalesce(d.change_id > l.change_id, true)
    )
),
relabelled_cells AS (
    SELECT r.organization_id, survey_id, filter_id, segment_id, prompt, survey_day, type_label,
           f.label AS filter_label, s.label AS segment_label,
           sum(submitted) / count(DISTINCT response_id) AS participation_rate,
           nullif(coalesce(sum(answer), 0) / sum(submitted), 'nan'::DOUBLE) AS own_score
    FROM staged r
    JOIN remaining_links ON source_id = response_id
    JOIN asked a USING (survey_id)
    JOIN labels f ON f.kind = 'filter' AND f.id = filter_id
    JOIN labels s ON s.kind = 'segment' AND s.id = segment_id
    WHERE stage = 'new' AND created_at IS NOT NULL AND prompt IS NOT NULL
      AND question_type IS NOT NULL
      AND least(r.organization_id, a.organization_id, f.organization_id, s.organization_id)
        = greatest(r.organization_id, a.organization_id, f.organization_id, s.organization_id)
    GROUP BY ALL
)
SELECT organization_id, survey_id, filter_id, segment_id, prompt, survey_day,
       filter_label, segment_label,
       CASE WHEN type_label = 'Scale' THEN nullif(
           avg(own_score) FILTER (type_label = 'Scale') OVER same_labels, 'nan'::DOUBLE
       ) END AS avg_score,
       c.participation_rate, s.participation_rate AS org_participation_rate
FROM relabelled_cells c JOIN survey_sums s USING (organization_id, survey_id)
WHERE stage = 'new'
WINDOW same_labels AS (PARTITION BY organization_id, segment_label, filter_label)
