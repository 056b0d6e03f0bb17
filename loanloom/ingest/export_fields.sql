SELECT
    *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) END AS texts,
    list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]*)?')
        THEN try_cast(t AS DECIMAL(10, 2)) END) AS amounts,
    list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, '-?[0-9]+')
        THEN try_cast(t AS INTEGER) END) AS integers,
    list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') AND t >= '0001'
        THEN try_cast(t AS DATE) END) AS dates
FROM export_csv_lines
WHERE line_no > 1 AND line <> ''
