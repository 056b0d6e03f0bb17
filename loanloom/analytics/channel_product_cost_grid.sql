WITH grid AS (
    SELECT channel, unnest((SELECT list(DISTINCT product_type) FROM marketing_costs)) AS product_type
    FROM (SELECT DISTINCT channel FROM marketing_costs)
),
prices AS (
    SELECT channel, product_type, count(cost_id) AS price_rows, avg(cost_per_lead) AS list_price
    FROM grid LEFT JOIN marketing_costs USING (channel, product_type)
    GROUP BY ALL
)
SELECT
    channel, prices.product_type, price_rows, list_price,
    count(application_channel) AS applications, count(marketing_cost) AS costed,
    coalesce(sum(marketing_cost), 0) AS booked_cost,
    booked_cost / nullif(costed * list_price, 0) AS cost_ratio
FROM prices
LEFT JOIN loan_applications a ON application_channel = channel AND a.product_type = prices.product_type
GROUP BY channel, prices.product_type, price_rows, list_price
