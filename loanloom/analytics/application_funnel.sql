SELECT
    date_trunc('month', application_date)::DATE AS month, application_channel,
    count(*) AS applications,
    count(*) FILTER (status = 'approved') AS approved,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status = 'pending') AS pending,
    approved / nullif(approved + rejected, 0) AS approval_rate,
    coalesce(sum(loan_amount) FILTER (status = 'approved'), 0) AS approved_amount,
    coalesce(sum(cost), 0) AS marketing_cost,
    coalesce(sum(cost), 0) / nullif(approved, 0) AS cost_per_approval,
    (median(approval_date - application_date) FILTER (status = 'approved'))::DOUBLE AS median_days
FROM (SELECT *, lower(application_status) AS status, marketing_cost AS cost FROM loan_applications)
GROUP BY month, application_channel
