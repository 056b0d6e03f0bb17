SELECT
    *,
    CASE
        WHEN repayment_id IS NULL OR loan_id IS NULL OR repayment_date IS NULL OR amount_due IS NULL
            OR amount_paid IS NULL OR payment_status IS NULL THEN 'incomplete'
        WHEN count(*) OVER (PARTITION BY repayment_id) > 1 THEN 'conflict'
        WHEN NOT EXISTS (FROM loan_applications WHERE application_id = loan_id) THEN 'orphan'
        WHEN NOT EXISTS (FROM {{approved_applications}} WHERE application_id = loan_id)
            THEN 'not_approved'
        ELSE 'clean'
    END AS verdict
FROM (SELECT *, count(*) AS copies FROM loan_repayments GROUP BY ALL)
