WITH RECURSIVE buckets AS (
    SELECT unnest(['Current', '1-29 Days', '30-59 Days', '60-89 Days', '90+ Days']) AS bucket
),
observed AS (
    SELECT
        from_bucket, to_bucket,
        sum(loans) / sum(sum(loans)) OVER (PARTITION BY from_bucket) AS chance
    FROM {{roll_rate_matrix}}
    WHERE month < DATE '2025-06-01'
    GROUP BY from_bucket, to_bucket
),
chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT bucket, bucket, (bucket NOT IN (SELECT from_bucket FROM observed))::DOUBLE FROM buckets
),
steps AS (
    SELECT 0 AS months_ahead, bucket AS delinquency_bucket, count(loan_id)::DOUBLE AS expected_loans
    FROM buckets
    LEFT JOIN (FROM {{loan_month_buckets}} WHERE month = DATE '2025-06-01') USING (bucket)
    GROUP BY bucket
    UNION ALL
    SELECT months_ahead + 1, to_bucket, sum(expected_loans * chance)
    FROM steps JOIN chances ON from_bucket = delinquency_bucket
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM steps
