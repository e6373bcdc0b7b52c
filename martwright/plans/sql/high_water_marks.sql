-- The fact's greatest updated_at before each of the enclosing statement's runs(run_at, n).
WITH RECURSIVE newest AS (
    SELECT extracted_at, max(updated_at) AS updated_at FROM {{plans/extracted_orders}} GROUP BY 1
),
marks(run_at, n, mark) AS (
    SELECT run_at, n, NULL::TIMESTAMP FROM runs WHERE n = 1
    UNION ALL
    SELECT r.run_at, r.n, if(m.n = 1 OR e.updated_at > m.mark, e.updated_at, m.mark)
    FROM marks m JOIN runs r ON r.n = m.n + 1 LEFT JOIN newest e ON e.extracted_at = m.run_at
)
SELECT * FROM marks
