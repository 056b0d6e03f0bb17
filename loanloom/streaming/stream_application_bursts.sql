WITH submissions AS (
    SELECT
        *,
        coalesce(changed_at > INTERVAL 30 MINUTE
            + lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at), true) AS opens
    FROM (SELECT DISTINCT * FROM application_changes)
    WHERE lower(application_status) = 'pending' AND customer_id IS NOT NULL
),
sessions AS (
    SELECT
        *,
        max(CASE WHEN opens THEN changed_at END) OVER (PARTITION BY customer_id ORDER BY changed_at)
            AS first_at
    FROM submissions
)
SELECT
    customer_id, first_at, max(changed_at) AS last_at, count(*) AS submissions,
    count(DISTINCT application_id) AS applications, max(loan_amount) AS largest_amount
FROM sessions
GROUP BY customer_id, first_at
HAVING applications > 1
