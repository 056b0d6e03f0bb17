WITH converted AS (
    SELECT
        *,
        list_transform(
            list_transform([application_date, approval_date, disbursement_date], lambda t: CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    THEN try_cast(t[1:10] AS DATE)
                WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN try_strptime(t, '%m/%d/%Y')::DATE
            END),
            lambda d: CASE WHEN year(d) >= 1583 THEN d END
        ) AS dates,
        try_cast(round(loan_amount, 2) AS DECIMAL(10, 2)) AS amount,
        try_cast(round(marketing_cost, 2) AS DECIMAL(10, 2)) AS cost
    FROM warehouse_applications
)
SELECT
    application_id, customer_id, dates[1] AS application_date, product_type, amount AS loan_amount,
    application_status, dates[2] AS approval_date, dates[3] AS disbursement_date,
    application_channel, cost AS marketing_cost,
    concat_ws(
        ',',
        CASE WHEN dates[1] IS NULL AND converted.application_date <> '' THEN 'application_date' END,
        CASE WHEN amount IS NULL AND converted.loan_amount IS NOT NULL THEN 'loan_amount' END,
        CASE WHEN dates[2] IS NULL AND converted.approval_date <> '' THEN 'approval_date' END,
        CASE WHEN dates[3] IS NULL AND converted.disbursement_date <> '' THEN 'disbursement_date' END,
        CASE WHEN cost IS NULL AND converted.marketing_cost IS NOT NULL THEN 'marketing_cost' END
    ) AS failed_columns
FROM converted
