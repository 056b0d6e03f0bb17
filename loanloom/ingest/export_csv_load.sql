-- A star marks a required column.
WITH layouts (table_name, names) AS (
    VALUES
        ('customers', ['customer_id*', 'first_name', 'last_name', 'date_of_birth', 'email',
            'phone_number', 'creation_date*', 'life_event']),
        ('loan_applications', ['application_id*', 'customer_id*', 'application_date*',
            'product_type*', 'sub_product*', 'loan_amount*', 'description', 'application_status*',
            'approval_date', 'disbursement_date', 'application_channel', 'marketing_cost*']),
        ('loan_repayments', ['repayment_id*', 'loan_id*', 'repayment_date*', 'amount_due*',
            'amount_paid*', 'payment_status*', 'days_past_due']),
        ('marketing_costs', ['cost_id*', 'channel*', 'product_type*', 'cost_per_lead*'])
),
cells AS (
    SELECT
        *,
        regexp_matches(name, 'amount|marketing_cost|per_lead') AS is_money,
        texts[place] IS NOT NULL AND CASE
            WHEN is_money THEN amounts[place] IS NULL
            WHEN name LIKE '%date%' THEN dates[place] IS NULL
            WHEN name = 'days_past_due' THEN integers[place] IS NULL
            ELSE false
        END AS is_bad
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM layouts)
    JOIN {{export_fields}} USING (table_name)
),
lines AS (
    SELECT
        file_name, line_no, table_name,
        arg_min(name, place) FILTER (is_bad) AS bad,
        arg_min(name, place) FILTER (name LIKE '%*' AND texts[place] IS NULL) AS missing,
        CASE
            WHEN bool_or(len(texts) IS DISTINCT FROM len(names)) THEN 'malformed'
            WHEN bad IS NOT NULL THEN 'bad_value'
            WHEN missing IS NOT NULL THEN 'missing_value'
            ELSE 'loaded'
        END AS outcome,
        any_value(texts[1]) AS first_field,
        arg_min(amounts[place], place) FILTER (is_money) AS first_money
    FROM cells
    GROUP BY file_name, line_no, table_name
)
SELECT
    file_name, line_no, table_name, outcome,
    CASE WHEN outcome <> 'malformed' THEN rtrim(coalesce(bad, missing), '*') END AS bad_column,
    CASE WHEN outcome = 'loaded' THEN first_field END AS record_id,
    CASE WHEN outcome = 'loaded' THEN first_money END AS amount
FROM lines
