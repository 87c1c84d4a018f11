-- The current heads in the order in which they may claim a branch.
SELECT record_id, name, row_number() OVER (ORDER BY length(name) DESC, record_id) AS row_no
FROM head_snapshots
WHERE name IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM head_snapshots)
