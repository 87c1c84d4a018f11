-- The dated snapshot that each response was fetched for, and its size in characters.
SELECT DISTINCT
    response_id,
    feed || strftime(make_timestamp(epoch_us(fetched_at)), '_%Y-%m-%d.json') AS snapshot_name,
    length(body) AS body_chars
FROM feed_responses
