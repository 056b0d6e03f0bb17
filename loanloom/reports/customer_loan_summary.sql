SELECT
    customer_id, first_name, last_name, life_event,
    count(application_id) AS total_applications,
    count(*) FILTER (lower(application_status) = 'approved') AS approved_applications,
    sum(loan_amount)::DECIMAL(20, 2) AS total_loan_amount,
    sum(marketing_cost)::DECIMAL(20, 2) AS total_marketing_cost,
    sum(loan_amount)::DOUBLE / count(loan_amount) AS avg_loan_amount
FROM customers JOIN loan_applications USING (customer_id)
GROUP BY ALL
HAVING count(application_id) > 0
