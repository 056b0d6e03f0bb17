"""Status values and lending policy constants. All ranges are inclusive."""

from datetime import date

# Extract date of the portfolio tables; the default as-of date for date-dependent jobs.
EXTRACT_DATE = date(2025, 6, 30)

APPROVED, REJECTED, PENDING = APPLICATION_STATUSES = ("Approved", "Rejected", "Pending")
PAID, LATE, DEFAULTED = PAYMENT_STATUSES = ("Paid", "Late", "Defaulted")

# Minimum days past due for each delinquency bucket; everything else is current.
CURRENT = "Current"
OVERDUE_BUCKETS = {"1-29 Days": 1, "30-59 Days": 30, "60-89 Days": 60, "90+ Days": 90}
BUCKETS = (CURRENT, *OVERDUE_BUCKETS)

# Days past due at which an instalment moves from late to defaulted.
DEFAULT_DAYS = 30

INSTALMENTS = 12
DAYS_BETWEEN_INSTALMENTS = 30

LOAN_AMOUNT_RANGE = (1_000, 100_000)
MARKETING_COST_RANGE = (50, 500)

# Days from application to approval and from application to disbursement.
APPROVAL_DELAY_RANGE = (1, 29)
DISBURSEMENT_DELAY_RANGE = (31, 44)
