WITH raw_customers AS {{models/typed_customers}}
SELECT * FROM {{models/stg_customers}}
