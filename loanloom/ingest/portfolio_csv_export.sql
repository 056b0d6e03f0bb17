WITH cells AS (
    SELECT
        table_name, present, nullif(value, '') AS field,
        CASE column_name WHEN 'phone' THEN 'phone_number'
            WHEN 'registration_date' THEN 'creation_date' ELSE column_name END AS export_name,
        regexp_matches(column_name, 'amount|marketing_cost|per_lead|days') AS is_number,
        column_name LIKE '%date%' AS is_date
    FROM {{portfolio_cells}}
)
SELECT
    table_name, export_name AS column_name,
    count(*) FILTER (present) AS row_count,
    count(*) FILTER (present) - count(field) AS null_count,
    (sum(length(field)) FILTER (NOT is_number AND NOT is_date))::BIGINT AS text_length,
    sum(CASE WHEN is_number THEN field END::DECIMAL(38, 2)) AS total,
    min(CASE WHEN is_date THEN field END::DATE) AS first_date,
    max(CASE WHEN is_date THEN field END::DATE) AS last_date
FROM cells
GROUP BY table_name, export_name
