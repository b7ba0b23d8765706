SELECT organization_id, segment_label, filter_label, count(*) AS n_cells,
       count(cell_score) AS n_scored, nullif(avg(cell_score), 'nan'::DOUBLE) AS avg_score
FROM cells WHERE stage = 'old' AND type_label = 'Scale'
GROUP BY organization_id, segment_label, filter_label
