SELECT
    application_id, customer_id, 'loan_application_' || application_id || '.txt' AS file_name,
    concat_ws(
        chr(10),
        'LOAN APPLICATION FORM',
        'Personal Information',
        concat('Full Name: ', first_name, ' ', last_name),
        concat('Email: ', email),
        concat('Phone Number: ', phone),
        'Application Details',
        concat('Application Date: ', application_date),
        concat('Product Type: ', product_type),
        concat('Sub-product: ', sub_product),
        concat('Requested Amount: ', '$' || format('{:,.2f}', loan_amount::DOUBLE)),
        concat('Loan Description: ', trim(regexp_replace(description, '[[:space:]]+', ' ', 'g'), ' ')),
        concat('Application Channel: ', application_channel),
        'INTERNAL USE ONLY - CONFIDENTIAL'
    ) AS form
FROM loan_applications JOIN customers USING (customer_id)
WHERE application_id IS NOT NULL
