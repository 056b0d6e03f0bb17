SELECT application_id, product_type
FROM loan_applications
WHERE regexp_matches(description, '[^[:space:]]')
    AND (application_date < DATE '2025-01-01' AND product_type IS NOT NULL) IS NOT TRUE
