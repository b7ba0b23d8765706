SELECT organization_id, segment_label, filter_label, count(DISTINCT survey_id) AS n_surveys,
       count(*) AS n_answers, avg(answer) AS score
FROM valid
JOIN units USING (organization_id, segment_id)
JOIN (SELECT DISTINCT response_id, filter_label FROM carried) USING (response_id)
WHERE segment_label IS NOT NULL AND filter_label IS NOT NULL
GROUP BY ALL
