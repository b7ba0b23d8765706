WITH rates AS (
    SELECT organization_id, survey_id, segment_id, segment_label, count(*) AS n_responses,
           sum(submitted) / count(*) AS participation_rate, any_value(org_rate) AS org_rate
    FROM invited
    JOIN units USING (organization_id, segment_id)
    JOIN (
        SELECT organization_id, survey_id, participation_rate AS org_rate
        FROM survey_sums WHERE stage = 'old'
    ) USING (organization_id, survey_id)
    GROUP BY organization_id, survey_id, segment_id, segment_label
)
SELECT *,
       (participation_rate - org_rate)
           / nullif(sqrt(org_rate * (1 - org_rate) / n_responses), 0) AS z_score,
       CASE WHEN z_score < -1.96 THEN 'below' WHEN z_score > 1.96 THEN 'above'
            ELSE 'within' END AS verdict
FROM rates
