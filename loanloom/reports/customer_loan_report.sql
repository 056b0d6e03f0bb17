SELECT
    *,
    (sign(total_marketing_cost) * sign(total_loan_amount)
        * ((abs(total_marketing_cost) * 2000000 + abs(total_loan_amount) * 100)::HUGEINT
            // nullif(abs(total_loan_amount) * 200, 0)::HUGEINT)) / 100 AS marketing_cost_percentage,
    ((late_payments * 20000 + total_repayments) // nullif(2 * total_repayments, 0)) / 100
        AS late_payment_percentage,
    -- The rating bands, by mean days past due.
    CASE
        WHEN avg_days_past_due = 0 THEN 'Excellent'
        WHEN avg_days_past_due <= 30 THEN 'Good'
        WHEN avg_days_past_due <= 90 THEN 'Fair'
        ELSE 'Poor'
    END AS customer_rating
FROM {{customer_loan_summary}} LEFT JOIN {{customer_repayment_metrics}} USING (customer_id)
