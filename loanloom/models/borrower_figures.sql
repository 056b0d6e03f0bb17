WITH lent AS (FROM {{approved_applications}} WHERE customer_id IS NOT NULL AND loan_amount > 0),
lateness AS (
    SELECT customer_id, count(*) FILTER (days_past_due > 0) / count(*) AS share
    FROM (SELECT DISTINCT customer_id, application_id FROM lent)
    JOIN loan_repayments ON loan_id = application_id
    GROUP BY customer_id
)
SELECT customer_id, count(*) AS loans, sum(loan_amount) AS amount, coalesce(share, 0) AS late_share
FROM lent LEFT JOIN lateness USING (customer_id)
GROUP BY customer_id, share
