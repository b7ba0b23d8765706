WITH invitations AS (
    SELECT DISTINCT change_id, response_id, organization_id, survey_id,
           changed_at + INTERVAL 72 HOUR AS due_at
    FROM response_changes WHERE op = 'insert' AND submitted_at IS NULL
)
SELECT * FROM invitations i
WHERE due_at < (SELECT max(changed_at) FROM response_changes)
  AND NOT EXISTS (
      SELECT 1 FROM response_changes c
      WHERE c.response_id = i.response_id AND c.change_id > i.change_id
        AND c.changed_at <= i.due_at AND (c.op = 'delete' OR c.submitted_at IS NOT NULL)
  )
