WITH updated_customers AS {{customer_upsert}},
updated_repayments AS {{repayment_merge}},
last_changes AS (
    FROM application_changes
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY changed_at DESC, change_id DESC) = 1
),
updated_applications AS (
    SELECT application_id, c.customer_id, c.loan_amount, c.application_status, a.marketing_cost
    FROM last_changes c LEFT JOIN loan_applications a USING (application_id)
    UNION ALL BY NAME
    FROM loan_applications ANTI JOIN last_changes USING (application_id)
)
SELECT * FROM (
    WITH customers AS (FROM updated_customers),
    loan_applications AS (FROM updated_applications),
    loan_repayments AS (FROM updated_repayments)
    SELECT * FROM {{customer_loan_report}}
)
