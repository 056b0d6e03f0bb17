SELECT
    repayment_id, loan_id, repayment_date, amount_due, amount_paid, payment_status, days_past_due,
    change_id, changed_at
FROM {{last_repayment_changes}}
WHERE op <> 'delete'
