SELECT r.run_at,
       count(*) FILTER (event = 'new') AS new_count,
       count(*) FILTER (event = 'returned') AS returned_count,
       count(*) FILTER (event = 'changed') AS changed_count,
       count(*) FILTER (event = 'deleted') AS deleted_count,
       count(*) FILTER (event = 'unchanged') AS unchanged_count,
       count(*) FILTER (is_open) AS open_count,
       sum(count(*) FILTER (opened_by = r.run_at)) OVER (ORDER BY r.run_at)::BIGINT AS history_rows
FROM {{plans/customer_runs}} r
LEFT JOIN {{plans/customer_states}} s ON s.run_at = r.run_at
GROUP BY r.run_at
