SELECT
    repayment_id, loan_id, repayment_date, amount_due, amount_paid, payment_status, days_past_due,
    change_id AS last_change_id
FROM {{last_repayment_changes}}
WHERE op <> 'delete'
UNION ALL
SELECT *, NULL FROM loan_repayments ANTI JOIN repayment_changes USING (repayment_id)
