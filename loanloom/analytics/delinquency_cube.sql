SELECT
    grouping(product_type, application_channel, life_event)::INTEGER AS level,
    product_type, application_channel, life_event,
    count(*) AS payments,
    count(*) FILTER (days_past_due > 0) AS delinquent,
    count(DISTINCT customer_id) AS borrowers,
    coalesce(sum(amount_due - amount_paid) FILTER (amount_due > amount_paid), 0) AS unpaid_amount,
    100 * delinquent / payments AS delinquency_rate
FROM loan_repayments
JOIN {{approved_applications}} ON loan_id = application_id
JOIN customers USING (customer_id)
GROUP BY CUBE (product_type, application_channel, life_event)
HAVING count(*) > 0
