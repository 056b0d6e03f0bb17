WITH layouts (table_name, names) AS (
    VALUES
        ('customers', ['customer_id', 'first_name', 'last_name', 'date_of_birth', 'email', 'phone',
            'registration_date', 'life_event']),
        ('loan_applications', ['application_id', 'customer_id', 'application_date', 'product_type',
            'loan_amount', 'application_status', 'application_channel', 'marketing_cost',
            'approval_date', 'disbursement_date']),
        ('loan_repayments', ['repayment_id', 'loan_id', 'repayment_date', 'amount_due',
            'amount_paid', 'payment_status', 'days_past_due'])
),
cells AS (
    SELECT
        table_name, column_name, line_no,
        CASE
            WHEN regexp_matches(column_name, 'amount|cost') THEN amounts[place]
            WHEN column_name = 'days_past_due' THEN integers[place]
        END AS number,
        CASE WHEN regexp_matches(column_name, 'amount|cost|days') THEN number::VARCHAR
             ELSE texts[place] END AS value
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM layouts)
    LEFT JOIN {{legacy_fields}} USING (table_name)
)
SELECT
    table_name, column_name, count(line_no) AS row_count,
    count(line_no) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    sum(number)::DECIMAL(38, 2) AS total
FROM cells
GROUP BY ALL
