WITH lines AS (
    SELECT doc_id, source, line, line_no, trim(line, E' \t\n\f\r' || chr(11)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
boilerplate AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 8
),
stripped AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (b.content IS NULL), '') AS text,
        count(b.content) AS n_removed_lines
    FROM lines LEFT JOIN boilerplate AS b ON lines.content = b.content
    GROUP BY doc_id
)
SELECT doc_id, stripped.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN stripped USING (doc_id)
