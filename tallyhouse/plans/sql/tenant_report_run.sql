WITH largest AS (
    SELECT organization_id FROM invited GROUP BY ALL ORDER BY count(*) DESC, organization_id LIMIT 1
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY survey_id, filter_id, segment_id) AS row_no
    FROM report_rows JOIN largest USING (organization_id) WHERE stage = 'old'
),
histograms AS (
    SELECT organization_id, survey_day, title, if(type_label = 'Scale', 'scale', 'boolean') AS stem,
           dense_rank() OVER (PARTITION BY type_label ORDER BY survey_id) AS row_no,
           count(*) FILTER (bucket = title) AS n, count(*) AS n_all
    FROM (
        SELECT *, unnest(if(type_label = 'Scale', range(1, 11), range(2))::VARCHAR[] || ['nan'])
            AS title
        FROM bucketed JOIN largest USING (organization_id)
    )
    GROUP BY organization_id, survey_id, survey_day, type_label, title
)
SELECT 'segment_report' AS file_name, row_no,
       unnest(['Avg Score by Segment&Filter', 'Participation rate', 'Org Avg Participation Rate'])
           AS column_name,
       organization_id, survey_day,
       unnest([avg_score, participation_rate, org_participation_rate]) AS value
FROM numbered
UNION ALL
SELECT stem || '_score', row_no, title, organization_id, survey_day, n FROM histograms
UNION ALL
SELECT stem || '_pct', row_no, title, organization_id, survey_day, n / n_all FROM histograms
