WITH RECURSIVE links AS {{linked_customers}},
reached (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM loan_repayments
    JOIN loan_applications ON loan_id = application_id
    JOIN customers USING (customer_id)
    WHERE days_past_due >= 90
    UNION ALL
    SELECT other, hops + 1, min(nearest_source)
    FROM reached JOIN links ON one = customer_id
    WHERE other NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY other, hops
)
SELECT * FROM reached
