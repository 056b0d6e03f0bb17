WITH postings AS (
    SELECT DISTINCT loan_id, changed_at, change_id, coalesce(days_past_due >= 30, false) AS serious
    FROM repayment_changes
    WHERE op = 'insert' AND loan_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY loan_id ORDER BY changed_at, change_id)
            - row_number() OVER (PARTITION BY loan_id, serious ORDER BY changed_at, change_id) AS run
    FROM postings
)
SELECT
    loan_id,
    list(change_id ORDER BY changed_at, change_id)[2] AS change_id,
    list(changed_at ORDER BY changed_at)[2] AS alert_at,
    min(changed_at) AS run_started_at, count(*) AS run_length
FROM numbered
WHERE serious
GROUP BY loan_id, run
HAVING count(*) > 1
