WITH spellings AS (
    SELECT 'application_status' AS column_name, application_status AS spelling, count(*) AS row_count
    FROM loan_applications GROUP BY ALL
    UNION ALL
    SELECT 'payment_status', payment_status, count(*) FROM loan_repayments GROUP BY ALL
),
words AS (
    SELECT 'application_status' AS used_in, unnest(['Approved', 'Rejected', 'Pending']) AS canonical
    UNION ALL
    SELECT 'payment_status', unnest(['Paid', 'Late', 'Defaulted'])
)
SELECT
    spellings.*, canonical,
    coalesce(spelling = canonical, false) AS matches_title,
    coalesce(spelling = upper(canonical), false) AS matches_upper,
    coalesce(lower(spelling) = lower(canonical), false) AS matches_any_case
FROM spellings
LEFT JOIN words ON used_in = column_name AND lower(trim(spelling, ' ')) = lower(canonical)
