WITH results AS {{delinquency_results_wide}},
blocks AS (
    SELECT DISTINCT
        product_type, '' AS bucket, [product_type, repeat('-', length(product_type))] AS texts
    FROM results
    UNION ALL
    SELECT product_type, delinquency_bucket, [
        delinquency_bucket || ': ' || delinquency_rate || '%',
        CASE WHEN delinquency_bucket <> 'Current' THEN '  Top 3 delinquent customers:' END,
        '    1. ' || coalesce(customer_1_name, '') || ' (Customer ID: ' || customer_1_id || ', '
            || customer_1_days_past_due || ' days past due)',
        '    2. ' || coalesce(customer_2_name, '') || ' (Customer ID: ' || customer_2_id || ', '
            || customer_2_days_past_due || ' days past due)',
        '    3. ' || coalesce(customer_3_name, '') || ' (Customer ID: ' || customer_3_id || ', '
            || customer_3_days_past_due || ' days past due)'
    ]
    FROM results
)
SELECT
    product_type,
    (row_number() OVER (PARTITION BY product_type ORDER BY bucket, place))::INTEGER AS line_no,
    line
FROM (SELECT *, generate_subscripts(texts, 1) AS place, unnest(texts) AS line FROM blocks)
WHERE line IS NOT NULL
