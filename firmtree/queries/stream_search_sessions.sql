-- Each visitor's sessions; a pause of more than 30 minutes starts a new one.
WITH searches AS (
    SELECT DISTINCT search_id, visitor_id, keyword, make_timestamp(epoch_us(searched_at)) AS moment
    FROM search_log
    WHERE visitor_id IS NOT NULL
),
paused AS (
    SELECT *, moment > lag(moment) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM searches
    WINDOW in_order AS (PARTITION BY visitor_id ORDER BY moment, search_id)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER in_order AS session_no
    FROM paused
    WINDOW in_order AS (PARTITION BY visitor_id ORDER BY moment, search_id)
)
SELECT
    visitor_id,
    min(moment) AS session_start,
    max(moment) AS session_end,
    count(*) AS searches,
    last(keyword ORDER BY moment, search_id) AS last_keyword
FROM numbered
GROUP BY visitor_id, session_no
