WITH stored AS (
    SELECT 'customers' AS table_name, NULL::DATE AS day, customer_id AS id, NULL::DECIMAL(10, 2) AS amount
    FROM customers
    UNION ALL SELECT 'loan_applications', NULL, application_id, loan_amount FROM loan_applications
    UNION ALL SELECT 'loan_repayments', NULL, repayment_id, amount_paid FROM loan_repayments
    UNION ALL
    SELECT table_name, delivered_at::DATE, texts[1], if(table_name = 'customers', NULL, amounts[5])
    FROM {{legacy_fields}}
    WHERE table_name IN ('customers', 'loan_applications', 'loan_repayments')
)
SELECT
    table_name, delivery_day,
    count(*) FILTER (day = delivery_day) AS appended_rows,
    count(day) AS external_rows,
    count(*) AS managed_rows,
    count(DISTINCT id) AS managed_ids,
    sum(amount) AS amount_total
FROM (SELECT DISTINCT table_name, day AS delivery_day FROM stored WHERE day IS NOT NULL)
JOIN stored USING (table_name)
WHERE day IS NULL OR day <= delivery_day
GROUP BY ALL
