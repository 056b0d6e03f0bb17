WITH payments AS (
    SELECT product_type, date_trunc('month', repayment_date)::DATE AS month, amount_paid
    FROM loan_repayments
    JOIN (SELECT DISTINCT application_id, product_type FROM {{approved_applications}})
        ON loan_id = application_id
    WHERE product_type IS NOT NULL
),
months AS (
    SELECT product_type, unnest(['2025-04-01', '2025-05-01', '2025-06-01'])::DATE AS month
    FROM (SELECT DISTINCT product_type FROM payments WHERE month < DATE '2025-04-01')
)
SELECT product_type, month, coalesce(sum(amount_paid), 0) AS actual
FROM months LEFT JOIN payments USING (product_type, month)
GROUP BY ALL
