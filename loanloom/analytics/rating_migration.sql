WITH rated AS (
    SELECT list_transform(
        [avg(days_past_due) FILTER (repayment_date <= DATE '2024-12-31'),
         avg(days_past_due) FILTER (repayment_date <= DATE '2025-06-30')],
        lambda mean: CASE WHEN mean = 0 THEN 'Excellent' WHEN mean <= 30 THEN 'Good'
            WHEN mean <= 90 THEN 'Fair' WHEN mean > 90 THEN 'Poor' ELSE 'Unrated' END
    ) AS ratings
    FROM loan_applications LEFT JOIN loan_repayments ON loan_id = application_id
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_rating) AS share
FROM (
    SELECT ratings[1] AS from_rating, ratings[2] AS to_rating, count(*) AS customers
    FROM rated GROUP BY ALL
)
