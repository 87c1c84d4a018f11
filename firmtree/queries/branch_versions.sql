-- One row per unbroken run of snapshots in which a code's record stays the same.
WITH calendar AS (
    SELECT
        snapshot_date,
        row_number() OVER (ORDER BY snapshot_date) AS day_no,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM branch_snapshots)
),
records AS (
    SELECT * FROM branch_snapshots JOIN calendar USING (snapshot_date)
    WHERE code IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY snapshot_date, code)
),
runs AS (
    SELECT
        *, day_no - row_number() OVER (PARTITION BY code, name, address, phone ORDER BY day_no) AS run
    FROM records
)
SELECT
    code,
    row_number() OVER (PARTITION BY code ORDER BY min(day_no)) AS version_no,
    name, address, phone,
    min(snapshot_date) AS valid_from,
    last(next_date ORDER BY day_no) AS valid_to
FROM runs
GROUP BY code, name, address, phone, run
