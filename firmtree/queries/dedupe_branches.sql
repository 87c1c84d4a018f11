-- The fate of every branch record when one is kept per snapshot and code.
SELECT
    record_id,
    CASE
        WHEN code IS NULL THEN 'no_code'
        WHEN record_id = first_value(record_id) OVER copies THEN 'kept'
        WHEN fields IS NOT DISTINCT FROM first_value(fields) OVER copies THEN 'repeat'
        ELSE 'conflict'
    END AS fate,
    CASE WHEN code IS NOT NULL THEN first_value(record_id) OVER copies END AS kept_record_id
FROM (SELECT *, [name, address, phone] AS fields FROM branch_snapshots)
WINDOW copies AS (PARTITION BY snapshot_date, code ORDER BY record_id)
