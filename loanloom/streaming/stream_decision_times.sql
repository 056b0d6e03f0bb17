WITH submitted AS (
    SELECT application_id, min(changed_at) AS submitted_at
    FROM application_changes WHERE lower(application_status) = 'pending' GROUP BY ALL
)
SELECT
    s.application_id, submitted_at,
    CASE lower(application_status) WHEN 'approved' THEN 'Approved' WHEN 'rejected' THEN 'Rejected' END
        AS decision,
    changed_at AS decided_at,
    (epoch_us(changed_at) - epoch_us(submitted_at)) // 1000000 AS wait_seconds
FROM submitted s
LEFT JOIN (FROM application_changes WHERE lower(application_status) IN ('approved', 'rejected')) d
    ON d.application_id = s.application_id
    AND changed_at BETWEEN submitted_at AND submitted_at + INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY s.application_id ORDER BY changed_at, change_id) = 1
