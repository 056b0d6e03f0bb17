WITH tested AS (
    SELECT [
        count(*) OVER (PARTITION BY customer_id) = 1,
        coalesce(first_name <> '' AND last_name <> '', false),
        total_loan_amount > 0,
        marketing_cost_percentage BETWEEN 0 AND 100,
        late_payment_percentage BETWEEN 0 AND 100,
        avg_days_past_due >= 0,
        NOT (customer_rating = 'Poor' AND avg_days_past_due IS NULL)
    ] AS verdicts
    FROM {{customer_loan_report}}
),
rules (rule_no, rule) AS (
    VALUES (1, 'customer_id_unique'), (2, 'name_present'), (3, 'loan_amount_positive'),
           (4, 'marketing_share_range'), (5, 'late_share_range'), (6, 'days_not_negative'),
           (7, 'rating_has_history')
)
SELECT
    rule,
    count(*) FILTER (ok) AS passed,
    count(*) FILTER (NOT ok) AS failed,
    count(verdict_no) - count(ok) AS skipped,
    passed / nullif(passed + failed, 0) AS pass_ratio
FROM rules
LEFT JOIN (SELECT generate_subscripts(verdicts, 1) AS verdict_no, unnest(verdicts) AS ok FROM tested)
    ON verdict_no = rule_no
GROUP BY rule
