WITH source AS {{customer_loan_report}},
target AS (
    WITH loan_applications AS (
        SELECT * REPLACE (round(loan_amount, 2) AS loan_amount) FROM warehouse_applications
    )
    SELECT * FROM {{customer_loan_report}}
)
SELECT
    coalesce(s.customer_id, t.customer_id) AS customer_id,
    coalesce(s.first_name, t.first_name) AS first_name,
    coalesce(s.last_name, t.last_name) AS last_name,
    coalesce(s.life_event, t.life_event) AS life_event,
    s.total_applications AS source_applications, s.approved_applications AS source_approved,
    s.total_loan_amount::DECIMAL(38, 2) AS source_amount, s.customer_rating AS source_rating,
    t.total_applications AS target_applications, t.approved_applications AS target_approved,
    t.total_loan_amount::DECIMAL(38, 2) AS target_amount, t.customer_rating AS target_rating
FROM source s FULL JOIN target t
    ON s.customer_id = t.customer_id
    AND s.first_name IS NOT DISTINCT FROM t.first_name
    AND s.last_name IS NOT DISTINCT FROM t.last_name
    AND s.life_event IS NOT DISTINCT FROM t.life_event
WHERE (source_applications, source_approved, source_amount, source_rating)
    IS DISTINCT FROM (target_applications, target_approved, target_amount, target_rating)
