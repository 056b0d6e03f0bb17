WITH loans AS (
    SELECT DISTINCT application_id AS loan_id, product_type, loan_amount
    FROM {{approved_applications}}
    WHERE application_id IS NOT NULL AND disbursement_date <= DATE '2025-06-30'
),
history AS (
    SELECT
        loan_id, sum(amount_paid) AS paid,
        first(days_past_due ORDER BY repayment_date DESC, days_past_due DESC NULLS LAST)
            AS days_past_due
    FROM loan_repayments
    WHERE repayment_date <= DATE '2025-06-30'
    GROUP BY loan_id
)
SELECT *, outstanding / sum(outstanding) OVER (PARTITION BY product_type) AS balance_share
FROM (
    SELECT
        product_type, {{delinquency_bucket}} AS delinquency_bucket, count(*) AS loans,
        sum(loan_amount - coalesce(paid, 0)) AS outstanding
    FROM loans LEFT JOIN history USING (loan_id)
    WHERE loan_amount > coalesce(paid, 0)
    GROUP BY ALL
)
