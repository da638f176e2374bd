SELECT idx FROM plan_changes WHERE op = 'delete'
