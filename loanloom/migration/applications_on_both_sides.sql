SELECT
    application_id, customer_id, application_date::VARCHAR AS application_date, product_type,
    loan_amount::DECIMAL(38, 9) AS loan_amount, application_status, application_channel,
    marketing_cost::DECIMAL(38, 9) AS marketing_cost, approval_date::VARCHAR AS approval_date,
    disbursement_date::VARCHAR AS disbursement_date, true AS in_source
FROM loan_applications
UNION ALL
SELECT *, false FROM warehouse_applications
