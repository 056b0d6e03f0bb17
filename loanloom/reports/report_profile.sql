WITH report AS {{customer_loan_report}},
names AS (
    SELECT
        ['customer_id', 'first_name', 'last_name', 'life_event', 'customer_rating'] AS texts,
        ['total_applications', 'approved_applications', 'total_loan_amount', 'total_marketing_cost',
         'avg_loan_amount', 'total_repayments', 'total_amount_paid', 'avg_days_past_due',
         'late_payments', 'marketing_cost_percentage', 'late_payment_percentage'] AS numbers
),
cells AS (
    SELECT
        unnest((SELECT texts FROM names)) AS column_name,
        unnest([customer_id, first_name, last_name, life_event, customer_rating]) AS text,
        NULL::DOUBLE AS number
    FROM report
    UNION ALL
    SELECT
        unnest((SELECT numbers FROM names)), NULL,
        unnest([total_applications, approved_applications, total_loan_amount, total_marketing_cost,
                avg_loan_amount, total_repayments, total_amount_paid, avg_days_past_due,
                late_payments, marketing_cost_percentage, late_payment_percentage])
    FROM report
),
figures AS (
    SELECT
        column_name, count(text) + count(number) AS n,
        count(DISTINCT text) + count(DISTINCT number) AS different,
        min(text) AS min_text, max(text) AS max_text,
        avg(number) AS mean, stddev_samp(number) AS stddev,
        list(number ORDER BY number) FILTER (number IS NOT NULL) AS sorted
    FROM (SELECT unnest(texts || numbers) AS column_name FROM names)
    LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT
    column_name,
    (SELECT count(*) FROM report) AS row_count,
    (SELECT count(*) FROM report) - n AS null_count,
    CASE WHEN column_name NOT LIKE 'avg%' THEN different END AS distinct_count,
    min_text, max_text, sorted[1] AS min_value, sorted[n] AS max_value, mean, stddev,
    sorted[ceil(0.25 * n)::BIGINT] AS q1,
    sorted[ceil(0.5 * n)::BIGINT] AS median,
    sorted[ceil(0.75 * n)::BIGINT] AS q3
FROM figures
