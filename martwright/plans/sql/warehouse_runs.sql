SELECT extracted_at AS run_at, row_number() OVER (ORDER BY extracted_at) AS n
FROM (SELECT extracted_at FROM order_extracts UNION SELECT extracted_at FROM customer_extracts)
