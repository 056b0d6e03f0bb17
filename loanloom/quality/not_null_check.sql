SELECT
    table_name, column_name, count(*) FILTER (present) AS row_count,
    count(*) FILTER (present AND value IS NULL) AS null_count, null_count = 0 AS passed
FROM {{portfolio_cells}}
WHERE column_name NOT IN (
    'first_name', 'last_name', 'date_of_birth', 'email', 'phone', 'life_event',
    'description', 'approval_date', 'disbursement_date', 'application_channel', 'days_past_due'
)
GROUP BY table_name, column_name
