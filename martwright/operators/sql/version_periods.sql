-- One row per version. Needs the same runs and offered as snapshot_states.
SELECT id, opened_by, valid_from,
       coalesce(max(deleted_at), lead(valid_from) OVER later) AS valid_to,
       coalesce(max(deleted_at), lead(opened_by) OVER later) AS closed_by
FROM {{operators/snapshot_states}}
WHERE opened_by IS NOT NULL
GROUP BY id, opened_by, valid_from
WINDOW later AS (PARTITION BY id ORDER BY opened_by)
