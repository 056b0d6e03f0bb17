WITH received AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month
    FROM repayment_changes
),
refreshes AS (SELECT DISTINCT month AS refresh_month FROM received),
last_changes AS (
    SELECT * FROM refreshes JOIN received ON month <= refresh_month
    QUALIFY row_number() OVER (
        PARTITION BY refresh_month, repayment_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
state AS (
    SELECT refresh_month, loan_id, days_past_due FROM last_changes WHERE op <> 'delete'
    UNION ALL
    SELECT refresh_month, loan_id, days_past_due
    FROM (SELECT *, unnest((SELECT list(refresh_month) FROM refreshes)) AS refresh_month
          FROM loan_repayments)
    ANTI JOIN last_changes USING (refresh_month, repayment_id)
)
SELECT
    refresh_month, product_type, {{delinquency_bucket}} AS delinquency_bucket, count(*) AS "count",
    100 * count(*) / sum(count(*)) OVER (PARTITION BY refresh_month, product_type)
        AS delinquency_rate
FROM state
JOIN {{approved_applications}} ON loan_id = application_id
JOIN customers USING (customer_id)
WHERE product_type IS NOT NULL
GROUP BY refresh_month, product_type, delinquency_bucket
