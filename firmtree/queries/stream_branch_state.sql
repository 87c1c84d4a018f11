-- The latest record of every branch code, and when the code was seen.
SELECT
    code, name, address, phone,
    min(snapshot_date) OVER of_code AS first_seen,
    snapshot_date AS last_seen,
    count(DISTINCT snapshot_date) OVER of_code AS snapshots_seen
FROM branch_snapshots
WHERE code IS NOT NULL
WINDOW of_code AS (PARTITION BY code)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY snapshot_date DESC, record_id) = 1
