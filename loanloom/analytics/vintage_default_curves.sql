WITH loans AS (
    SELECT application_id, date_trunc('month', min(disbursement_date))::DATE AS vintage
    FROM {{approved_applications}}
    WHERE application_id IS NOT NULL
    GROUP BY application_id
),
aged AS (
    SELECT
        vintage, unnest(range(13))::INTEGER AS months_on_book,
        date_diff('month', vintage, (
            SELECT min(repayment_date) FROM loan_repayments
            WHERE loan_id = application_id AND lower(payment_status) = 'defaulted'
        )) AS default_age
    FROM loans
)
SELECT
    vintage, months_on_book, count(*) AS loans,
    count(*) FILTER (default_age <= months_on_book) AS defaulted_loans,
    defaulted_loans / count(*) AS default_rate
FROM aged
WHERE vintage + to_months(months_on_book) <= DATE '2025-06-30'
GROUP BY vintage, months_on_book
