WITH payments AS (
    SELECT customer_id AS payer, loan_repayments.*
    FROM loan_repayments
    JOIN (SELECT DISTINCT application_id, customer_id FROM loan_applications)
        ON loan_id = application_id
)
SELECT
    application_id, customer_id, application_date,
    count(payer) AS prior_payments,
    count(*) FILTER (lower(payment_status) = 'late') AS prior_late,
    count(*) FILTER (lower(payment_status) = 'defaulted') AS prior_defaults,
    coalesce(sum(amount_paid), 0) AS prior_paid,
    max(days_past_due) AS worst_days,
    max(repayment_date) AS last_due_date
FROM {{dated_applications}}
LEFT JOIN payments ON payer = customer_id AND repayment_date < application_date
GROUP BY ALL
