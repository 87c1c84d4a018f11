-- Every archived branch name without U+0020.
SELECT record_id, replace(name, ' ', '') AS name
FROM branch_snapshots
