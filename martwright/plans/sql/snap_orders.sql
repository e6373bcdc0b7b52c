WITH runs AS {{plans/order_runs}},
offered AS (SELECT order_id AS id, * FROM {{plans/extracted_orders}})
SELECT o.* EXCLUDE (id, extracted_at), v.valid_from, v.valid_to
FROM {{operators/version_periods}} v
JOIN offered o ON o.id = v.id AND o.extracted_at = v.opened_by
