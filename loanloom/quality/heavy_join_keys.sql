SELECT
    key_column, key_value, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS table_rows
FROM (
    SELECT 'loan_id' AS key_column, loan_id AS key_value FROM loan_repayments
    UNION ALL
    SELECT 'customer_id', customer_id FROM loan_applications
)
GROUP BY key_column, key_value
QUALIFY key_value IS NOT NULL AND estimated_rows * 100 > table_rows
