-- The newest version of every key after every run, worked out one run at a time.
-- The enclosing statement defines runs(run_at, n) and offered(id, extracted_at, updated_at).
WITH RECURSIVE state(id, n, run_at, valid_from, opened_by, deleted_at, event) AS (
    SELECT DISTINCT id, 0::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::TIMESTAMP,
           NULL::TIMESTAMP, 'none'
    FROM offered
    UNION ALL
    SELECT id, n, run_at,
           CASE WHEN event = 'returned' AND updated_at < deleted_at THEN run_at
                WHEN event IN ('new', 'returned', 'changed') THEN updated_at ELSE valid_from END,
           CASE WHEN event IN ('new', 'returned', 'changed') THEN run_at ELSE opened_by END,
           CASE event WHEN 'deleted' THEN run_at WHEN 'returned' THEN NULL ELSE deleted_at END,
           event
    FROM (
        SELECT s.id, r.n, r.run_at, s.valid_from, s.opened_by, s.deleted_at, o.updated_at,
               CASE WHEN s.valid_from IS NOT NULL AND s.deleted_at IS NULL THEN
                        CASE WHEN o.id IS NULL THEN 'deleted'
                             WHEN o.updated_at <= r.run_at AND o.updated_at > s.valid_from
                                 THEN 'changed'
                             ELSE 'unchanged' END
                    WHEN o.updated_at <= r.run_at THEN if(s.valid_from IS NULL, 'new', 'returned')
                    ELSE 'none' END AS event
        FROM state s
        JOIN runs r ON r.n = s.n + 1
        LEFT JOIN offered o ON o.id = s.id AND o.extracted_at = r.run_at)
)
SELECT *, valid_from IS NOT NULL AND deleted_at IS NULL AS is_open FROM state WHERE n > 0
