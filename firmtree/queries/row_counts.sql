-- The number of rows in every input table.
SELECT 'branch_snapshots' AS table_name, count(*) AS row_count FROM branch_snapshots
UNION ALL SELECT 'head_snapshots', count(*) FROM head_snapshots
UNION ALL SELECT 'feed_responses', count(*) FROM feed_responses
UNION ALL SELECT 'head_aliases', count(*) FROM head_aliases
UNION ALL SELECT 'firm_to_group', count(*) FROM firm_to_group
UNION ALL SELECT 'mapping_lines', count(*) FROM mapping_lines
UNION ALL SELECT 'futures_ib', count(*) FROM futures_ib
UNION ALL SELECT 'search_log', count(*) FROM search_log
UNION ALL SELECT 'match_reviews', count(*) FROM match_reviews
UNION ALL SELECT 'group_reviews', count(*) FROM group_reviews
