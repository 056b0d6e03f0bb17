WITH frequencies AS (
    SELECT table_name, column_name, value, count(*) AS frequency
    FROM {{portfolio_cells}}
    WHERE value IS NOT NULL AND NOT regexp_matches(column_name, 'date|amount|_cost|cost_per|days')
    GROUP BY ALL
),
described AS (
    SELECT *, count(*) OVER own AS all_values, sum(frequency) OVER own AS all_rows
    FROM frequencies
    WINDOW own AS (PARTITION BY table_name, column_name)
),
pairs AS (
    SELECT
        c.table_name AS child_table, c.column_name AS child_column,
        p.table_name AS parent_table, p.column_name AS parent_column,
        c.all_values AS child_values, p.all_values AS parent_values, count(*) AS shared_values,
        sum(c.frequency * p.frequency)::DECIMAL(38, 0) AS join_rows,
        count(*) / any_value(c.all_values) AS containment,
        any_value(p.all_values / p.all_rows) AS parent_uniqueness
    FROM described c JOIN described p ON c.value = p.value AND c.table_name <> p.table_name
    GROUP BY ALL
)
SELECT *, containment >= 0.9 AND parent_uniqueness >= 0.9 AS is_foreign_key FROM pairs
