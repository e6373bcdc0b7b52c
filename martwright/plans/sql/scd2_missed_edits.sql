WITH cells AS (
    SELECT customer_id, extracted_at, column_name, value FROM {{plans/extracted_customers}}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN
        (first_name, last_name, email, phone, segment, tier, city, state, country))
)
SELECT s.run_at, s.id AS customer_id, h.column_name, h.value AS history_value, c.value AS source_value
FROM {{plans/customer_states}} s
JOIN cells h ON h.customer_id = s.id AND h.extracted_at = s.opened_by
JOIN cells c ON c.customer_id = s.id AND c.extracted_at = s.run_at AND c.column_name = h.column_name
WHERE s.is_open AND h.value IS DISTINCT FROM c.value
