WITH dated AS {{dated_applications}}
SELECT
    a.application_id, a.customer_id, a.application_date, count(*) AS earlier_count,
    coalesce(sum(e.loan_amount), 0) AS earlier_amount,
    min(a.application_date - e.application_date)::INTEGER AS days_since_last
FROM dated a JOIN dated e
    ON a.customer_id = e.customer_id AND a.application_date - e.application_date BETWEEN 1 AND 30
GROUP BY ALL
