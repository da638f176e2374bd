SELECT * FROM plan_records
