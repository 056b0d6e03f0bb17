WITH exposures AS (
    SELECT customer_id, sum(loan_amount) AS exposure
    FROM (SELECT DISTINCT application_id, customer_id, loan_amount FROM {{approved_applications}})
    WHERE application_id IS NOT NULL AND customer_id IS NOT NULL AND loan_amount > 0
    GROUP BY customer_id
)
SELECT
    *,
    row_number() OVER ranking AS position,
    sum(exposure) OVER ranking / sum(exposure) OVER () AS cumulative_share,
    ceil(10 * row_number() OVER ranking / count(*) OVER ())::INTEGER AS decile
FROM exposures
WINDOW ranking AS (ORDER BY exposure DESC, customer_id)
