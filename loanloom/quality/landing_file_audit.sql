WITH headers (table_name, header) AS (
    VALUES
        ('customers', 'customer_id,first_name,last_name,date_of_birth,email,phone,'
            || 'registration_date,life_event'),
        ('loan_applications', 'application_id,customer_id,application_date,product_type,loan_amount,'
            || 'application_status,application_channel,marketing_cost,approval_date,disbursement_date'),
        ('loan_repayments', 'repayment_id,loan_id,repayment_date,amount_due,amount_paid,'
            || 'payment_status,days_past_due')
),
lines AS (
    SELECT *, CASE WHEN line_no > 1 THEN nullif(line, '') END AS data
    FROM legacy_csv_lines LEFT JOIN headers USING (table_name)
)
SELECT
    file_name,
    strftime(make_timestamp(epoch_us(min(delivered_at))), '%Y-%m-%d-%H-%M') AS delivery_label,
    count(*) FILTER (line_no = 1 AND line = header) > 0 AS header_ok,
    count(*) FILTER (line_no > 1 AND line = '') AS empty_lines,
    count(data) AS data_lines,
    count(data) FILTER (len(string_split(line, ',')) IS DISTINCT FROM len(string_split(header, ',')))
        AS wrong_field_count,
    count(data) - count(DISTINCT data) AS repeated_lines
FROM lines
GROUP BY file_name
