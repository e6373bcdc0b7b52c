SELECT extracted_at AS run_at, row_number() OVER (ORDER BY extracted_at) AS n
FROM customer_extracts GROUP BY extracted_at
