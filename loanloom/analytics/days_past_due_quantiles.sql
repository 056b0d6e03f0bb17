WITH measured AS (
    SELECT
        product_type, unnest(['days_past_due', 'shortfall']) AS measure,
        unnest([days_past_due, amount_due - amount_paid])::DOUBLE AS value
    FROM loan_repayments JOIN {{approved_applications}} ON loan_id = application_id
    WHERE days_past_due > 0 AND product_type IS NOT NULL
),
listed AS (
    SELECT
        product_type, measure, unnest([25, 50, 75, 90, 99]) AS percentile,
        count(*) AS value_count, list(value ORDER BY value) AS sorted
    FROM measured
    WHERE value IS NOT NULL
    GROUP BY product_type, measure
)
SELECT * EXCLUDE sorted, sorted[(value_count * percentile + 99) // 100] AS estimate FROM listed
