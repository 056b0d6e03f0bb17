-- DuckDB's levenshtein counts bytes, so one edit is spelled out here in code points.
WITH people AS (
    SELECT customer_id, date_of_birth, translate(
        trim(first_name, ' ') || ' ' || trim(last_name, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS name
    FROM customers
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
)
SELECT
    a.customer_id AS customer_a, b.customer_id AS customer_b,
    min((a.name <> b.name)::INTEGER) AS name_distance
FROM people a JOIN people b ON a.date_of_birth = b.date_of_birth AND a.customer_id < b.customer_id
WHERE list_bool_or(list_transform(
    range(length(a.name) + 1),
    lambda n: left(a.name, n) = left(b.name, n) AND (
        substr(a.name, n + 2) IN (substr(b.name, n + 2), substr(b.name, n + 1))
        OR substr(a.name, n + 1) = substr(b.name, n + 2)
    )
))
GROUP BY ALL
