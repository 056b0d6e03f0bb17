SELECT application_id AS loan_id, instalment_no, due_date, instalment AS amount_due
FROM {{priced_instalments}}
