WITH latest AS (
    SELECT * EXCLUDE (delivered_at, file_name, line_no) FROM {{customer_versions}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM customers ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT *, 'replaced' FROM latest SEMI JOIN customers USING (customer_id)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN customers USING (customer_id)
