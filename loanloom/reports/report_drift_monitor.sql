WITH earlier_applications AS (FROM loan_applications WHERE application_date <= '2024-12-31'),
earlier_repayments AS (FROM loan_repayments WHERE repayment_date <= '2024-12-31'),
editions AS (
    SELECT 'new' AS edition, * FROM {{customer_loan_report}}
    UNION ALL BY NAME (
        WITH loan_applications AS (FROM earlier_applications),
        loan_repayments AS (FROM earlier_repayments)
        SELECT 'old' AS edition, * FROM {{customer_loan_report}}
    )
    UNION ALL BY NAME SELECT 'neither' AS edition
),
cells AS (
    SELECT *, CASE WHEN NOT regexp_matches(column_name, 'customer|name|event')
        THEN round(try_cast(value AS DOUBLE), 6) END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM editions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE edition)))
),
totals AS (
    SELECT
        column_name,
        count(value) FILTER (edition = 'old') AS old_values,
        count(value) FILTER (edition = 'new') AS new_values,
        count(*) FILTER (edition = 'old' AND value IS NULL) AS old_nulls,
        count(*) FILTER (edition = 'new' AND value IS NULL) AS new_nulls
    FROM cells
    GROUP BY column_name
),
gaps AS (
    SELECT
        column_name, number, CASE WHEN number IS NULL THEN value END AS word,
        count(*) FILTER (edition = 'old') / any_value(old_values)
            - count(*) FILTER (edition = 'new') / any_value(new_values) AS gap
    FROM cells JOIN totals USING (column_name)
    WHERE value IS NOT NULL AND old_values > 0 AND new_values > 0
    GROUP BY ALL
),
drifts AS (
    SELECT column_name, if(count(number) > 0, max(abs(reached)), sum(abs(gap)) / 2) AS drift
    FROM (SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY number) AS reached FROM gaps)
    GROUP BY column_name
)
SELECT * FROM totals LEFT JOIN drifts USING (column_name)
