-- Every mapped firm with the company at the end of its line of owners.
WITH RECURSIVE stripped AS (
    SELECT
        regexp_replace(firm, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g') AS firm,
        regexp_replace(group_name, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g')
            AS parent
    FROM firm_to_group
),
links AS (
    SELECT firm, min(parent) AS parent FROM stripped
    WHERE firm <> '' AND parent <> '' AND firm <> parent
    GROUP BY firm
),
-- Walking down from the companies without an owner never reaches a loop.
owned AS (
    SELECT firm, parent AS root, 1::BIGINT AS depth FROM links
    WHERE parent NOT IN (SELECT firm FROM links)
    UNION ALL
    SELECT links.firm, root, depth + 1 FROM links JOIN owned ON links.parent = owned.firm
)
SELECT firm, parent AS direct_parent, root AS ultimate_parent, depth, root IS NULL AS looped
FROM links LEFT JOIN owned USING (firm)
