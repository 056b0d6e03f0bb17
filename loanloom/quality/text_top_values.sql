WITH counted AS (
    SELECT
        table_name, column_name, value, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
    FROM {{portfolio_cells}}
    WHERE present AND table_name <> 'marketing_costs'
        AND NOT regexp_matches(column_name, 'date|amount|cost|days')
    GROUP BY table_name, column_name, value
)
SELECT
    table_name, column_name,
    (row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, value))::INTEGER
        AS rank,
    value, row_count, share
FROM counted
WHERE value IS NOT NULL
QUALIFY rank <= 10
