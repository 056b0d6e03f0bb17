WITH RECURSIVE days AS (
    SELECT
        loan_id, repayment_date,
        coalesce(sum(amount_due), 0) AS day_due, coalesce(sum(amount_paid), 0) AS day_paid,
        row_number() OVER (PARTITION BY loan_id ORDER BY repayment_date) AS day_no
    FROM loan_repayments
    WHERE loan_id IS NOT NULL AND repayment_date IS NOT NULL
    GROUP BY loan_id, repayment_date
),
carried (loan_id, day_no, arrears, arrears_since) AS (
    SELECT DISTINCT loan_id, 0::BIGINT, 0::DECIMAL(38, 2), NULL::DATE FROM days
    UNION ALL
    SELECT
        days.loan_id, days.day_no, greatest(arrears + day_due - day_paid, 0),
        CASE WHEN arrears + day_due > day_paid THEN coalesce(arrears_since, repayment_date) END
    FROM carried JOIN days ON days.loan_id = carried.loan_id AND days.day_no = carried.day_no + 1
)
SELECT * EXCLUDE day_no FROM days JOIN carried USING (loan_id, day_no)
