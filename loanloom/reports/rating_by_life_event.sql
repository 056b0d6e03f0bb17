SELECT
    life_event, customer_rating,
    count(*) AS customers,
    count(*) - count(avg_days_past_due) AS without_history,
    count(*) / sum(count(*)) OVER (PARTITION BY life_event) AS share
FROM {{customer_loan_report}}
GROUP BY life_event, customer_rating
