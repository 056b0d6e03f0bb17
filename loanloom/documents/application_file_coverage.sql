WITH forms AS (
    SELECT
        application_id, count(*) AS n,
        first(file_path ORDER BY updated_at DESC, file_path DESC) AS latest_path
    FROM {{application_file_listing}}
    GROUP BY application_id
),
expected AS (
    SELECT DISTINCT application_id FROM loan_applications WHERE application_date >= DATE '2025-01-01'
)
SELECT
    application_id, coalesce(n, 0) AS file_count, latest_path,
    CASE
        WHEN n IS NULL THEN 'missing'
        WHEN (application_id IN (SELECT application_id FROM loan_applications)) IS NOT TRUE
            THEN 'unknown_application'
        WHEN n > 1 THEN 'several'
        ELSE 'ok'
    END AS finding
FROM forms FULL JOIN expected USING (application_id)
WHERE application_id IS NOT NULL
