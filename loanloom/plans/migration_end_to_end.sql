WITH fields AS {{legacy_fields}},
customers AS (
    SELECT
        texts[1] AS customer_id, texts[2] AS first_name, texts[3] AS last_name,
        texts[8] AS life_event
    FROM fields WHERE table_name = 'customers'
),
loan_applications AS (
    SELECT
        texts[1] AS application_id, texts[2] AS customer_id, amounts[5] AS loan_amount,
        texts[6] AS application_status, amounts[8] AS marketing_cost
    FROM fields WHERE table_name = 'loan_applications'
),
loan_repayments AS {{stream_csv_landing}}
SELECT
    customer_rating, count(*) AS report_rows,
    sum(total_applications)::BIGINT AS total_applications,
    sum(approved_applications)::BIGINT AS approved_applications,
    sum(total_loan_amount) AS total_loan_amount,
    sum(total_repayments)::BIGINT AS total_repayments,
    sum(total_amount_paid) AS total_amount_paid,
    sum(late_payments)::BIGINT AS late_payments,
    count(*) FILTER (lower(life_event) = 'retirement') AS retirement_rows
FROM {{customer_loan_report}}
GROUP BY customer_rating
