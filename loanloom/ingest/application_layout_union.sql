SELECT
    'export' AS source, file_name, line_no,
    texts[1] AS application_id, texts[2] AS customer_id, dates[3] AS application_date,
    texts[4] AS product_type, texts[5] AS sub_product, amounts[6] AS loan_amount,
    texts[7] AS description, texts[8] AS application_status, dates[9] AS approval_date,
    dates[10] AS disbursement_date, texts[11] AS application_channel, amounts[12] AS marketing_cost
FROM {{export_fields}}
WHERE table_name = 'loan_applications' AND len(texts) = 12
UNION ALL
SELECT
    'legacy', file_name, line_no, texts[1], texts[2], dates[3], texts[4], NULL, amounts[5],
    NULL, texts[6], dates[9], dates[10], texts[7], amounts[8]
FROM {{legacy_fields}}
WHERE table_name = 'loan_applications' AND len(texts) = 10
