-- Whom to contact with which copy on 2024-03-15 (DuckDB dialect).
WITH a AS (SELECT * FROM (
-- include: _assignments
) WHERE exec_date = '20240315'),
copy AS (
    SELECT group_uuid, min(marketing_copy) AS marketing_copy FROM group_catalog
    WHERE regexp_replace(marketing_copy, '[\s\pZ\x{0B}\x{85}]+', '', 'g') <> '' GROUP BY group_uuid
)
SELECT a.exec_date, a.cust_uuid, a.group_uuid, copy.marketing_copy
FROM a JOIN copy ON a.group_uuid = copy.group_uuid AND a.group_uuid <> ''
WHERE a.cust_uuid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM customer_feed f WHERE f.feed_date = '20240315' AND f.IDENTIFIER_ID = a.cust_uuid
      AND (lower(f.I_DONTMKT) = 'true' OR lower(f.I_MKTBLACKLIST) = 'true'))
