SELECT
    file_name, texts[1] AS repayment_id, texts[2] AS loan_id, texts[3] AS repayment_date,
    amounts[4] AS amount_due, amounts[5] AS amount_paid, texts[6] AS payment_status,
    integers[7] AS days_past_due
FROM {{legacy_fields}}
WHERE table_name = 'loan_repayments'
