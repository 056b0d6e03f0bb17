SELECT *, (("count" * 20000 + total_payments) // (2 * total_payments)) / 100 AS delinquency_rate
FROM (
    SELECT
        product_type, delinquency_bucket, count(*) AS "count",
        (sum(count(*)) OVER (PARTITION BY product_type))::BIGINT AS total_payments
    FROM {{repayment_fact_table}}
    WHERE product_type IS NOT NULL
    GROUP BY product_type, delinquency_bucket
)
