-- Every archived branch name with variant characters in their common form.
SELECT record_id, replace(name, '臺', '台') AS name
FROM branch_snapshots
