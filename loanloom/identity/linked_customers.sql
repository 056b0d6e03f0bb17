WITH contacts AS (
    SELECT
        customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM customers WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customers WHERE length(digits) >= 7
)
SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.customer_id <> b.customer_id
