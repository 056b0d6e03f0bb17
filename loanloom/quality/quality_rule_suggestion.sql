WITH cells AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR, registration_date < '2025-01-01' IS TRUE AS old FROM customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE old)))
    UNION ALL
    SELECT 'loan_applications', *
    FROM (SELECT COLUMNS(*)::VARCHAR, application_date < '2025-01-01' IS TRUE AS old FROM loan_applications)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE old)))
    UNION ALL
    SELECT 'loan_repayments', *
    FROM (SELECT COLUMNS(*)::VARCHAR, repayment_date < '2025-01-01' IS TRUE AS old FROM loan_repayments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE old)))
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_matches(column_name, 'amount|cost|days')
            THEN try_cast(value AS DECIMAL(12, 2)) END AS number,
        CASE WHEN NOT regexp_matches(column_name, 'date|amount|cost|days') THEN value END AS text,
        count(*) OVER same_value AS occurrences,
        bool_or(old) OVER same_value AS known
    FROM cells
    WINDOW same_value AS (PARTITION BY table_name, column_name, value)
),
baseline AS (
    SELECT
        table_name, column_name, count(*) AS size, count(value) AS n, count(DISTINCT text) AS texts,
        list(number ORDER BY number) FILTER (number IS NOT NULL) AS numbers
    FROM typed WHERE old GROUP BY ALL HAVING n > 0
),
rules AS (
    SELECT
        table_name, column_name, 'range' AS rule,
        numbers[(n + 99) // 100] AS low, numbers[(99 * n + 99) // 100] AS high
    FROM baseline WHERE numbers IS NOT NULL
    UNION ALL BY NAME SELECT table_name, column_name, 'not_null' AS rule FROM baseline WHERE n >= 0.99 * size
    UNION ALL BY NAME SELECT table_name, column_name, 'unique' AS rule FROM baseline WHERE texts >= 0.95 * n
    UNION ALL BY NAME SELECT table_name, column_name, 'value_set' AS rule FROM baseline WHERE texts BETWEEN 1 AND 50
)
SELECT
    table_name, column_name, rule, low, high,
    count(*) FILTER (NOT old AND (value IS NOT NULL OR rule = 'not_null')) AS tested,
    count(*) FILTER (NOT old AND CASE rule
        WHEN 'not_null' THEN value IS NULL
        WHEN 'unique' THEN value IS NOT NULL AND occurrences > 1
        WHEN 'value_set' THEN value IS NOT NULL AND NOT known
        ELSE number NOT BETWEEN low AND high
    END) AS failed
FROM rules JOIN typed USING (table_name, column_name)
GROUP BY ALL
