SELECT
    'fk_customer' AS constraint_name, customer_id AS missing_key,
    count(*) AS child_rows, sum(loan_amount) AS amount
FROM loan_applications ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT 'fk_loan', loan_id, count(*), sum(amount_paid)
FROM loan_repayments ANTI JOIN loan_applications ON loan_id = application_id
WHERE loan_id IS NOT NULL
GROUP BY loan_id
