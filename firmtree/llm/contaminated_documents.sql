WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL
        SELECT false, doc_id, text FROM documents
    )
),
widths AS (
    SELECT list(DISTINCT least(len(words), 5)) AS widths FROM texts WHERE is_item AND len(words) > 0
),
sized AS (
    SELECT
        *,
        unnest(if(is_item, [least(len(words), 5)], (SELECT widths FROM widths))) AS width
    FROM texts
    WHERE len(words) > 0
),
shingles AS (
    SELECT DISTINCT
        is_item,
        id,
        unnest([
            array_to_string(words[start:start + width - 1], ' ')
            FOR start IN range(1, len(words) - width + 2)
        ]) AS shingle
    FROM sized
),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles
    FROM shingles
    WHERE is_item
)
SELECT
    id AS doc_id,
    item_id,
    count(*) AS shared_shingles,
    item_shingles,
    count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, item_shingles
HAVING 100 * count(*) >= 75 * item_shingles
