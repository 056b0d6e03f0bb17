-- Every cell of the portfolio as text, plus one cell per column that is not `present`.
SELECT 'customers' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, true AS present FROM customers
    UNION ALL BY NAME SELECT false AS present
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
UNION ALL
SELECT 'loan_applications', * FROM (
    SELECT COLUMNS(*)::VARCHAR, true AS present FROM loan_applications
    UNION ALL BY NAME SELECT false AS present
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
UNION ALL
SELECT 'loan_repayments', * FROM (
    SELECT COLUMNS(*)::VARCHAR, true AS present FROM loan_repayments
    UNION ALL BY NAME SELECT false AS present
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
UNION ALL
SELECT 'marketing_costs', * FROM (
    SELECT COLUMNS(*)::VARCHAR, true AS present FROM marketing_costs
    UNION ALL BY NAME SELECT false AS present
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
