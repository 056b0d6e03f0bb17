SELECT * FROM (
    SELECT
        'customers' AS table_name, customer_id AS key_value,
        count(*) AS row_count, count(DISTINCT t) AS versions
    FROM customers t GROUP BY customer_id
    UNION ALL
    SELECT 'loan_applications', application_id, count(*), count(DISTINCT t)
    FROM loan_applications t GROUP BY application_id
    UNION ALL
    SELECT 'loan_repayments', repayment_id, count(*), count(DISTINCT t)
    FROM loan_repayments t GROUP BY repayment_id
    UNION ALL
    SELECT 'marketing_costs', cost_id, count(*), count(DISTINCT t)
    FROM marketing_costs t GROUP BY cost_id
)
WHERE key_value IS NOT NULL AND row_count > 1
