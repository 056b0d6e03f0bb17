SELECT
    product_type, delinquency_bucket, delinquency_rate,
    worst[1].name AS customer_1_name, worst[1].id AS customer_1_id,
    worst[1].days AS customer_1_days_past_due,
    worst[2].name AS customer_2_name, worst[2].id AS customer_2_id,
    worst[2].days AS customer_2_days_past_due,
    worst[3].name AS customer_3_name, worst[3].id AS customer_3_id,
    worst[3].days AS customer_3_days_past_due
FROM {{delinquency_rates}}
LEFT JOIN (
    SELECT
        product_type, delinquency_bucket,
        list({'name': first_name || ' ' || last_name, 'id': customer_id, 'days': days_past_due}
             ORDER BY days_past_due DESC, customer_id, first_name || ' ' || last_name NULLS LAST)
            AS worst
    FROM {{repayment_fact_table}}
    WHERE days_past_due > 0
    GROUP BY product_type, delinquency_bucket
) USING (product_type, delinquency_bucket)
