WITH a AS (SELECT *, lower(application_status) AS status FROM loan_applications),
r AS (SELECT *, lower(payment_status) AS status FROM loan_repayments),
tested (rule, verdicts) AS (
    SELECT 'application_status_known', list(status IN ('approved', 'rejected', 'pending')) FROM a
    UNION ALL
    SELECT 'loan_amount_range', list(loan_amount BETWEEN 1000 AND 100000) FROM a
    UNION ALL
    SELECT 'marketing_cost_range', list(marketing_cost BETWEEN 50 AND 500) FROM a
    UNION ALL
    SELECT 'approval_delay', list(approval_date - application_date BETWEEN 1 AND 29) FROM a
    UNION ALL
    SELECT 'disbursement_delay', list(disbursement_date - application_date BETWEEN 31 AND 44) FROM a
    UNION ALL
    SELECT 'dates_match_status', list(CASE
        WHEN status = 'approved' THEN approval_date IS NOT NULL AND disbursement_date IS NOT NULL
        WHEN status <> 'approved' THEN approval_date IS NULL AND disbursement_date IS NULL
    END) FROM a
    UNION ALL
    SELECT 'payment_status_known', list(status IN ('paid', 'late', 'defaulted')) FROM r
    UNION ALL
    SELECT 'paid_within_due', list(CASE
        WHEN amount_due + amount_paid IS NOT NULL THEN amount_paid BETWEEN 0 AND amount_due
    END) FROM r
    UNION ALL
    SELECT 'days_match_status', list(CASE
        WHEN status IS NULL OR days_past_due IS NULL THEN NULL
        WHEN status = 'paid' THEN days_past_due = 0
        WHEN status = 'late' THEN days_past_due BETWEEN 1 AND 29
        WHEN status = 'defaulted' THEN days_past_due >= 30
        ELSE false
    END) FROM r
)
SELECT
    rule,
    coalesce(len(list_filter(verdicts, lambda ok: ok)), 0) AS passed,
    coalesce(len(list_filter(verdicts, lambda ok: NOT ok)), 0) AS failed,
    coalesce(len(verdicts), 0) - passed - failed AS skipped,
    passed / nullif(passed + failed, 0) AS pass_ratio
FROM tested
