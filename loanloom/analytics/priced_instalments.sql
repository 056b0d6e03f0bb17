SELECT
    *,
    disbursement_date + 30 * instalment_no AS due_date,
    (sign(loan_amount) * (((abs(loan_amount) * 100)::BIGINT + 6) // 12) * 0.01)::DECIMAL(10, 2)
        AS instalment
FROM (SELECT *, unnest(range(1, 13))::INTEGER AS instalment_no FROM {{approved_applications}})
