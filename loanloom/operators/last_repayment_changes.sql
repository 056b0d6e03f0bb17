SELECT * FROM repayment_changes
QUALIFY row_number() OVER (PARTITION BY repayment_id ORDER BY changed_at DESC, change_id DESC) = 1
