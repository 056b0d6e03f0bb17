WITH scheduled AS (
    SELECT application_id AS loan_id, due_date, instalment AS scheduled_amount
    FROM {{priced_instalments}}
    WHERE application_id IS NOT NULL AND disbursement_date IS NOT NULL AND loan_amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY application_id, instalment_no ORDER BY disbursement_date, loan_amount
    ) = 1
),
booked AS (
    SELECT loan_id, repayment_date AS due_date, count(*) AS n, sum(amount_due) AS amount
    FROM loan_repayments SEMI JOIN scheduled USING (loan_id)
    GROUP BY ALL
)
SELECT
    loan_id, due_date,
    CASE
        WHEN n IS NULL THEN 'missing'
        WHEN scheduled_amount IS NULL THEN 'unscheduled'
        WHEN scheduled_amount <> coalesce(amount, 0) THEN 'amount_differs'
    END AS finding,
    scheduled_amount, coalesce(n, 0) AS booked_rows, coalesce(amount, 0) AS booked_amount
FROM scheduled FULL JOIN booked USING (loan_id, due_date)
WHERE due_date <= DATE '2025-06-30' AND finding IS NOT NULL
