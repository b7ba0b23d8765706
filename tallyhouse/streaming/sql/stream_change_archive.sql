SELECT DISTINCT *, changed_at::DATE AS change_day FROM response_changes
