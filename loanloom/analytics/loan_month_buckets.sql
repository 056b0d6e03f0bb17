SELECT loan_id, month, {{delinquency_bucket}} AS bucket
FROM (
    SELECT
        loan_id, date_trunc('month', repayment_date)::DATE AS month,
        max(days_past_due) AS days_past_due
    FROM loan_repayments
    WHERE loan_id IS NOT NULL AND repayment_date IS NOT NULL
    GROUP BY ALL
)
