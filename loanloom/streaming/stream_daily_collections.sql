SELECT
    make_timestamp(epoch_us(changed_at))::DATE AS day, count(*) AS postings,
    coalesce(sum(amount_due), 0) AS amount_due, coalesce(sum(amount_paid), 0) AS amount_paid,
    count(*) FILTER (days_past_due > 0) AS delinquent,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_arrivals
FROM (SELECT DISTINCT * FROM repayment_changes WHERE op = 'insert')
GROUP BY ALL
