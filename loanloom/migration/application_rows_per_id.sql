SELECT
    application_id,
    coalesce(list(cells ORDER BY cells) FILTER (in_source), []) AS source,
    coalesce(list(cells ORDER BY cells) FILTER (NOT in_source), []) AS target,
    sum(loan_amount) FILTER (in_source) AS source_amount,
    sum(loan_amount) FILTER (NOT in_source) AS target_amount
FROM (
    SELECT *, [
        customer_id, application_date, product_type, loan_amount::VARCHAR, application_status,
        application_channel, marketing_cost::VARCHAR, approval_date, disbursement_date
    ] AS cells
    FROM {{applications_on_both_sides}}
)
GROUP BY application_id
