-- The branch archive without outer Unicode white space in its text columns.
SELECT
    record_id,
    snapshot_date,
    regexp_replace(code, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g') AS code,
    regexp_replace(name, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g') AS name,
    regexp_replace(address, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g') AS address,
    regexp_replace(phone, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g') AS phone
FROM branch_snapshots
