-- The ten most searched keywords of every UTC hour.
WITH counts AS (
    SELECT
        date_trunc('hour', make_timestamp(epoch_us(searched_at))) AS window_start,
        regexp_replace(keyword, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g')
            AS stripped,
        count(DISTINCT search_id) AS searches
    FROM search_log
    GROUP BY ALL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY searches DESC, stripped) AS row_no,
    stripped AS keyword,
    searches
FROM counts
WHERE stripped <> ''
QUALIFY row_no <= 10
