SELECT
    application_id,
    CASE
        WHEN bool_or(lower(application_status) = 'approved') THEN true
        WHEN bool_or(lower(application_status) = 'rejected') THEN false
    END AS approved
FROM loan_applications
WHERE application_id IS NOT NULL
GROUP BY application_id
HAVING min(application_date) >= DATE '2025-01-01'
