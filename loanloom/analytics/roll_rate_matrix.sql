WITH months AS {{loan_month_buckets}}
SELECT
    a.month, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY a.month, a.bucket) AS roll_rate
FROM months a JOIN months b ON a.loan_id = b.loan_id AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY a.month, a.bucket, b.bucket
