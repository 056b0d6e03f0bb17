SELECT
    application_id,
    EXISTS (
        FROM loan_repayments
        WHERE loan_id = application_id AND lower(payment_status) = 'defaulted'
            AND repayment_date <= paid_out_on + 180
    ) AS defaulted
FROM (
    SELECT application_id, min(disbursement_date) AS paid_out_on
    FROM {{approved_applications}} GROUP BY ALL
)
WHERE application_id IS NOT NULL AND paid_out_on BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
