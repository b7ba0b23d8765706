SELECT organization_id, question_id, segment_id, bucket, count(*) AS n_answers,
       count(*) / sum(count(*)) OVER (PARTITION BY organization_id, question_id, segment_id)
           AS share,
       sum(count(*)) OVER (PARTITION BY organization_id, question_id, bucket)
           / sum(count(*)) OVER (PARTITION BY organization_id, question_id) AS org_share
FROM bucketed JOIN units USING (organization_id, segment_id)
GROUP BY organization_id, question_id, segment_id, bucket
