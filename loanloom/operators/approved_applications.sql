SELECT * FROM loan_applications WHERE lower(application_status) = 'approved'
