WITH demand AS (
    SELECT product_type, sub_product, count(*) AS n, sum(loan_amount) AS amount
    FROM loan_applications GROUP BY ALL
)
SELECT
    product_type, sub_product, listed IS NOT NULL AS in_catalogue,
    coalesce(n, 0) AS applications, coalesce(amount, 0) AS requested_amount,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY product_type) AS product_share
FROM demand
FULL JOIN (SELECT DISTINCT *, true AS listed FROM sub_products) USING (product_type, sub_product)
