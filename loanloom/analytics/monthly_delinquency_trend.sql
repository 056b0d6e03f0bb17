WITH monthly AS (
    SELECT
        product_type, date_trunc('month', repayment_date)::DATE AS month, count(*) AS payments,
        count(*) FILTER (days_past_due > 0) AS delinquent,
        coalesce(sum(amount_due), 0) AS amount_due, coalesce(sum(amount_paid), 0) AS amount_paid
    FROM loan_repayments JOIN {{approved_applications}} ON loan_id = application_id
    WHERE repayment_date IS NOT NULL AND product_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    100 * delinquent / payments AS delinquency_rate,
    (SELECT 100 * e.delinquent / e.payments FROM monthly e
     WHERE e.product_type = m.product_type AND date_diff('month', e.month, m.month) = 1)
        AS previous_rate,
    (SELECT 100 * sum(e.delinquent) / sum(e.payments) FROM monthly e
     WHERE e.product_type = m.product_type AND date_diff('month', e.month, m.month) BETWEEN 0 AND 2)
        AS three_month_rate
FROM monthly m
