WITH compared AS (
    SELECT organization_id, survey_id, filter_id, segment_id,
           CASE WHEN o.stage IS NULL THEN 'added' WHEN n.stage IS NULL THEN 'removed'
                ELSE 'changed' END AS status,
           o.avg_score AS old_avg_score, n.avg_score AS new_avg_score,
           o.participation_rate AS old_participation_rate,
           n.participation_rate AS new_participation_rate,
           o.org_participation_rate AS old_org_participation_rate,
           n.org_participation_rate AS new_org_participation_rate
    FROM (SELECT * FROM report_rows WHERE stage = 'old') o
    FULL JOIN (SELECT * FROM report_rows WHERE stage = 'new') n
        USING (organization_id, survey_id, filter_id, segment_id)
)
SELECT * FROM compared
WHERE status <> 'changed'
   OR (old_avg_score IS NULL) <> (new_avg_score IS NULL)
   OR (old_avg_score <> new_avg_score AND abs(old_avg_score - new_avg_score) > 1e-9)
   OR abs(old_participation_rate - new_participation_rate) > 1e-9
   OR abs(old_org_participation_rate - new_org_participation_rate) > 1e-9
