WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM raw_customers
    UNION
    SELECT customer_id, 'phone', nullif(trim(phone, ' '), '+1-555-000-0000') FROM raw_customers
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE contact != '' AND a.customer_id != b.customer_id
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reached GROUP BY customer_id
