WITH sightings AS (
    SELECT
        *,
        (first_name, last_name, date_of_birth, email, phone, registration_date, life_event) AS details
    FROM {{customer_versions}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, delivered_at ORDER BY file_name DESC, line_no DESC
    ) = 1
),
versions AS (
    SELECT * FROM sightings
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY delivered_at)
)
SELECT
    customer_id, (row_number() OVER in_time)::INTEGER AS version_no,
    first_name, last_name, date_of_birth, email, phone, registration_date, life_event,
    delivered_at AS valid_from, lead(delivered_at) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY customer_id ORDER BY delivered_at)
