SELECT DISTINCT ON (change_id) * FROM plan_changes
