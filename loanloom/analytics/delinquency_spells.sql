WITH days AS (
    SELECT loan_id, repayment_date, coalesce(max(days_past_due), 0) AS overdue_by
    FROM loan_repayments
    WHERE loan_id IS NOT NULL AND repayment_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    late.loan_id, min(late.repayment_date) AS spell_start, max(late.repayment_date) AS spell_end,
    count(*) AS due_dates, max(late.overdue_by) AS worst_days, cure.repayment_date AS cured_on
FROM (FROM days WHERE overdue_by > 0) late
ASOF LEFT JOIN (FROM days WHERE overdue_by <= 0) cure
    ON late.loan_id = cure.loan_id AND late.repayment_date < cure.repayment_date
GROUP BY late.loan_id, cure.repayment_date
