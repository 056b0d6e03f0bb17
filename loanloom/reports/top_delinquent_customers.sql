SELECT
    product_type, delinquency_bucket,
    (row_number() OVER (
        PARTITION BY product_type, delinquency_bucket ORDER BY max(days_past_due) DESC, customer_id
    ))::INTEGER AS rank,
    customer_id,
    min(first_name || ' ' || last_name) AS customer_name,
    max(days_past_due) AS days_past_due
FROM {{repayment_fact_table}}
WHERE days_past_due > 0 AND product_type IS NOT NULL
GROUP BY product_type, delinquency_bucket, customer_id
QUALIFY rank <= 3
