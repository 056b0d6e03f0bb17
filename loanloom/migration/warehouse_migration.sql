WITH figures AS (
    SELECT
        table_name,
        count(*) FILTER (present) // count(DISTINCT column_name) AS row_count,
        count(DISTINCT value) FILTER ((table_name, column_name) IN (
            ('customers', 'customer_id'), ('loan_applications', 'application_id'),
            ('loan_repayments', 'repayment_id')
        )) AS distinct_ids,
        count(*) FILTER (present AND value IS NULL) AS null_cells,
        sum(CASE WHEN column_name IN ('loan_amount', 'amount_paid') THEN value END::DECIMAL(38, 2))
            AS amount_total
    FROM {{portfolio_cells}}
    WHERE table_name <> 'marketing_costs' AND column_name NOT IN ('sub_product', 'description')
    GROUP BY table_name
)
SELECT
    table_name, unnest(['source', 'external', 'managed']) AS stage,
    row_count, distinct_ids, null_cells, amount_total, 0::BIGINT AS differing_rows
FROM figures
