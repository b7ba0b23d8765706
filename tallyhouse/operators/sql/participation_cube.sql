WITH cubed AS (
    SELECT organization_id,
           concat_ws('+', if(grouping(survey_id) = 0, 'survey', NULL),
                          if(grouping(segment_id) = 0, 'segment', NULL),
                          if(grouping(filter_id) = 0, 'filter', NULL)) AS named,
           survey_id, segment_id, filter_id, count(DISTINCT response_id) AS n_responses,
           count(DISTINCT response_id) FILTER (submitted = 1) AS n_submitted
    FROM invited LEFT JOIN links USING (organization_id, response_id)
    GROUP BY organization_id, CUBE (survey_id, segment_id, filter_id)
)
SELECT organization_id, if(named = '', 'all', named) AS level, survey_id, segment_id, filter_id,
       n_responses, n_submitted, n_submitted / n_responses AS participation_rate
FROM cubed
WHERE contains(named, 'survey') = (survey_id IS NOT NULL)
  AND contains(named, 'segment') = (segment_id IS NOT NULL)
  AND contains(named, 'filter') = (filter_id IS NOT NULL)
