WITH scheduled AS (
    SELECT * FROM {{priced_instalments}}
    WHERE product_type IS NOT NULL AND disbursement_date IS NOT NULL AND loan_amount IS NOT NULL
),
rates AS (
    SELECT product_type, sum(amount_paid) / nullif(sum(amount_due), 0) AS collection_rate
    FROM loan_repayments JOIN scheduled ON loan_id = application_id AND instalment_no = 1
    WHERE repayment_date <= DATE '2025-06-30' AND amount_due + amount_paid IS NOT NULL
    GROUP BY product_type
)
SELECT
    product_type, date_trunc('month', due_date)::DATE AS month, count(*) AS instalments,
    sum(instalment) AS scheduled_amount, collection_rate,
    sum(instalment) * collection_rate AS expected_amount
FROM scheduled LEFT JOIN rates USING (product_type)
WHERE due_date > DATE '2025-06-30'
GROUP BY product_type, month, collection_rate
