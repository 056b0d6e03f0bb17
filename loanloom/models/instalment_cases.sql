SELECT
    loan_id, repayment_date,
    row_number() OVER (PARTITION BY loan_id ORDER BY repayment_date) - 1 AS earlier_instalments,
    coalesce(bool_or(days_past_due > 0), false) AS overdue
FROM loan_repayments
WHERE loan_id IS NOT NULL AND repayment_date IS NOT NULL
GROUP BY loan_id, repayment_date
QUALIFY earlier_instalments > 0 AND repayment_date >= DATE '2025-04-01'
