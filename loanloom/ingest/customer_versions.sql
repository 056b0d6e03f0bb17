SELECT
    texts[1] AS customer_id, texts[2] AS first_name, texts[3] AS last_name,
    dates[4] AS date_of_birth, texts[5] AS email, texts[6] AS phone,
    dates[7] AS registration_date, texts[8] AS life_event,
    delivered_at, file_name, line_no
FROM {{export_fields}}
WHERE table_name = 'customers' AND len(texts) = 8 AND texts[1] IS NOT NULL
    AND dates[7] IS NOT NULL AND (texts[4] IS NULL OR dates[4] IS NOT NULL)
