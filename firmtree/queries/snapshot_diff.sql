-- The codes that opened, closed or changed between each snapshot and the one before it.
WITH registers AS (
    SELECT 'heads' AS register, * FROM head_snapshots
    UNION ALL
    SELECT 'branches', * FROM branch_snapshots
),
calendar AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY register ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT register, snapshot_date FROM registers)
),
records AS (
    SELECT * FROM registers
    WHERE code IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY register, snapshot_date, code)
),
earlier AS (
    SELECT r.* REPLACE (c.snapshot_date AS snapshot_date)
    FROM records r JOIN calendar c ON c.register = r.register AND c.previous_date = r.snapshot_date
),
later AS (
    SELECT * FROM records JOIN calendar USING (register, snapshot_date)
    WHERE previous_date IS NOT NULL
),
compared AS (
    SELECT
        register, snapshot_date, code,
        CASE
            WHEN earlier.record_id IS NULL THEN 'opened'
            WHEN later.record_id IS NULL THEN 'closed'
            ELSE 'changed'
        END AS change,
        list_concat(
            if(earlier.name IS DISTINCT FROM later.name, ['name'], []),
            if(earlier.address IS DISTINCT FROM later.address, ['address'], []),
            if(earlier.phone IS DISTINCT FROM later.phone, ['phone'], [])
        ) AS changed_fields,
        earlier.name AS old_name,
        later.name AS new_name
    FROM earlier FULL JOIN later USING (register, snapshot_date, code)
)
SELECT * REPLACE (if(change = 'changed', changed_fields, []) AS changed_fields)
FROM compared
WHERE change <> 'changed' OR len(changed_fields) > 0
