WITH cells AS (
    SELECT
        *,
        CASE WHEN contains(column_name, 'date') THEN try_cast(value AS DATE) END AS day,
        CASE WHEN NOT regexp_matches(column_name, 'date|amount|cost|days') THEN value END AS text
    FROM {{portfolio_cells}}
    WHERE table_name <> 'marketing_costs'
),
figures AS (
    SELECT
        table_name,
        count(*) FILTER (present) // count(DISTINCT column_name) AS row_count,
        count(*) FILTER (present AND value IS NULL) AS null_cells,
        count(*) FILTER (text = '') AS empty_cells,
        coalesce(sum(length(text)), 0)::BIGINT AS text_length,
        sum(CASE WHEN column_name IN ('loan_amount', 'amount_paid') THEN value END::DECIMAL(38, 2))
            AS amount_total,
        min(day) AS first_date,
        max(day) AS last_date
    FROM cells
    GROUP BY table_name
)
SELECT table_name, unnest(['orc', 'json', 'parquet']) AS stage, * EXCLUDE table_name FROM figures
