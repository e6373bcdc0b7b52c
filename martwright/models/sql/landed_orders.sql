-- The order feed with the value of each typed column beside its text.
SELECT b.*, CAST(d.value AS DATE) AS order_date_value, c.value AS created_at_value,
       u.value AS updated_at_value,
       CASE WHEN regexp_full_match(total_amount, ' *[+-]?\d+(\.\d+)? *')
            THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(12, 2)) END AS total_amount_value
FROM bronze_orders b
LEFT JOIN {{models/landed_times}} d ON d.text = b.order_date
LEFT JOIN {{models/landed_times}} c ON c.text = b.created_at
LEFT JOIN {{models/landed_times}} u ON u.text = b.updated_at
