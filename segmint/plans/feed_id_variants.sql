-- Ids sharing a canonical form (trimmed, upper-cased) with another id (DuckDB dialect).
WITH ids AS (
    SELECT IDENTIFIER_ID AS cust_uuid, count(*) AS rows,
        upper(regexp_replace(IDENTIFIER_ID, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS canonical
    FROM customer_feed WHERE IDENTIFIER_ID IS NOT NULL GROUP BY IDENTIFIER_ID
),
shared AS (SELECT canonical FROM ids GROUP BY canonical HAVING count(*) >= 2)
SELECT canonical, cust_uuid, rows FROM ids JOIN shared USING (canonical)
