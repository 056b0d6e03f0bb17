SELECT
    application_id,
    coalesce(given, 'Application for ' || sub_product || ' ' || product_type || ' of $'
        || format('{:,.2f}', loan_amount::DOUBLE) || '.') AS description,
    given IS NULL AS is_fallback
FROM (
    SELECT *, nullif(regexp_replace(description, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') AS given
    FROM loan_applications
)
