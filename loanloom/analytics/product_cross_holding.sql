WITH held AS (
    SELECT customer_id, product_type, count(*) OVER (PARTITION BY product_type) AS holders
    FROM {{approved_applications}}
    WHERE customer_id IS NOT NULL AND product_type IS NOT NULL
    GROUP BY customer_id, product_type
)
SELECT
    a.product_type AS product_a, b.product_type AS product_b, a.holders AS holders_a,
    count(*) AS holders_both, count(*) / a.holders AS confidence,
    confidence * (SELECT count(DISTINCT customer_id) FROM held) / b.holders AS lift
FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product_type <> b.product_type
GROUP BY a.product_type, b.product_type, a.holders, b.holders
