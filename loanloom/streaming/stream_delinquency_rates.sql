WITH loan_repayments AS {{stream_repayment_upsert}}
SELECT * FROM {{delinquency_rates}}
