WITH RECURSIVE links AS {{linked_customers}},
reachable (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
),
members AS (SELECT customer_id, min(reached) AS group_id FROM reachable GROUP BY customer_id),
credit AS (SELECT customer_id, sum(loan_amount) AS amount FROM {{approved_applications}} GROUP BY ALL)
SELECT
    customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(amount) OVER (PARTITION BY group_id), 0) AS group_amount
FROM members LEFT JOIN credit USING (customer_id)
