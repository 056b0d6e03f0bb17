SELECT
    customer_id,
    count(DISTINCT repayment_id) AS total_repayments,
    sum(amount_paid)::DECIMAL(20, 2) AS total_amount_paid,
    sum(days_past_due)::DOUBLE / count(days_past_due) AS avg_days_past_due,
    count(*) FILTER (lower(payment_status) = 'late') AS late_payments
FROM loan_applications JOIN loan_repayments ON loan_id = application_id
WHERE customer_id IS NOT NULL
GROUP BY customer_id
