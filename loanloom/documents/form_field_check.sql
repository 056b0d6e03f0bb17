WITH scans AS (
    SELECT
        file_path, application_id, string_split_regex(content, '\r?\n') AS lines,
        trim(list_filter(lines, lambda l: starts_with(l, 'Product Type:'))[1][14:], ' ')
            AS form_product,
        replace(trim(list_filter(lines, lambda l: starts_with(l, 'Requested Amount:'))[1][18:], ' '),
            ',', '') AS written
    FROM {{application_file_listing}} JOIN application_files USING (file_path)
    WHERE application_id IS NOT NULL
),
forms AS (
    SELECT *, CASE WHEN regexp_full_match(written, '\$[0-9]{1,8}\.[0-9]{2}')
        THEN written[2:] END::DECIMAL(10, 2) AS form_amount
    FROM scans
)
SELECT
    file_path, forms.application_id, form_amount, form_product,
    CASE
        WHEN count(a.application_id) = 0 THEN 'unknown_application'
        WHEN form_amount IS NULL OR form_product IS NULL THEN 'unreadable'
        WHEN bool_or(loan_amount = form_amount
            AND translate(product_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                = translate(form_product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
            THEN 'match'
        WHEN bool_or(loan_amount = form_amount) THEN 'product_differs'
        ELSE 'amount_differs'
    END AS finding
FROM forms LEFT JOIN loan_applications a ON a.application_id = forms.application_id
GROUP BY file_path, forms.application_id, form_amount, form_product
