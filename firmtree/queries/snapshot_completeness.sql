-- The share of the previous snapshot's codes that each snapshot still holds.
WITH registers AS (
    SELECT 'heads' AS register, * FROM head_snapshots
    UNION ALL
    SELECT 'branches', * FROM branch_snapshots
),
calendar AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY register ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT register, snapshot_date FROM registers)
),
codes AS (
    SELECT DISTINCT register, snapshot_date, code FROM registers
),
sizes AS (
    SELECT register, snapshot_date, count(code) AS code_count FROM codes GROUP BY ALL
),
shares AS (
    SELECT c.register, c.snapshot_date, count(later.code) / count(*) AS kept_share
    FROM calendar c
    JOIN codes earlier ON earlier.register = c.register AND earlier.snapshot_date = c.previous_date
    LEFT JOIN codes later
        ON later.register = c.register
        AND later.snapshot_date = c.snapshot_date
        AND later.code = earlier.code
    WHERE earlier.code IS NOT NULL
    GROUP BY ALL
)
SELECT
    register, snapshot_date, code_count, previous_date, kept_share,
    coalesce(kept_share < 0.9, false) AS suspect
FROM calendar
JOIN sizes USING (register, snapshot_date)
LEFT JOIN shares USING (register, snapshot_date)
