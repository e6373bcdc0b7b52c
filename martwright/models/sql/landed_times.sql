-- Every text in the landing feeds that is a well-formed time, with its value.
SELECT text, TRY_CAST(trim(text, ' ') AS TIMESTAMP) AS value
FROM (SELECT unnest([order_date, created_at, updated_at]) AS text FROM bronze_orders
      UNION SELECT unnest([created_at, updated_at]) FROM bronze_customers)
WHERE regexp_full_match(text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)? *')
  AND value >= TIMESTAMP '0001-01-01'
