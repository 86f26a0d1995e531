-- The raw records of every source, told apart by `source`.
SELECT 'quejas_raw' AS source, * FROM quejas_raw
UNION ALL BY NAME
SELECT 'quejas_next' AS source, * FROM quejas_next
UNION ALL BY NAME
SELECT DISTINCT 'quejas_feed' AS source, * FROM quejas_feed
