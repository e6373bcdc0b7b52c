-- The customer history after the enclosing statement's runs(run_at, n).
WITH offered AS (SELECT customer_id AS id, * FROM {{plans/extracted_customers}})
SELECT c.* EXCLUDE (id, extracted_at), md5(c.id || '|' || v.valid_from::VARCHAR) AS scd_id,
       c.updated_at AS scd_updated_at, v.valid_from, v.valid_to, v.opened_by, v.closed_by
FROM {{operators/version_periods}} v
JOIN offered c ON c.id = v.id AND c.extracted_at = v.opened_by
