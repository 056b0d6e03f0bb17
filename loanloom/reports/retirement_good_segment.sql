SELECT
    customer_id, first_name, last_name, life_event,
    total_applications, total_loan_amount, avg_days_past_due
FROM {{customer_loan_report}}
WHERE customer_rating = 'Good' AND lower(life_event) = 'retirement'
