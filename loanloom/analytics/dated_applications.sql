SELECT application_id, customer_id, application_date, max(loan_amount) AS loan_amount
FROM loan_applications
WHERE application_id IS NOT NULL AND customer_id IS NOT NULL AND application_date IS NOT NULL
GROUP BY ALL
