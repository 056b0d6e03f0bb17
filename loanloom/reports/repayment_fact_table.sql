SELECT
    loan_repayments.*, product_type, customer_id, first_name, last_name,
    {{delinquency_bucket}} AS delinquency_bucket,
    coalesce(strftime(repayment_date, '%Y-%m'), 'unknown') AS repayment_month
FROM loan_repayments
JOIN {{approved_applications}} ON loan_id = application_id
JOIN customers USING (customer_id)
