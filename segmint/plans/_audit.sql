-- Assignment log rows for every date, stamped 202403180030 (DuckDB dialect).
WITH a AS (
-- include: _assignments
),
snapshot AS (
-- include: customer_tags
)
SELECT a.exec_date, '202403180030' AS create_datetime, a.cust_uuid,
    coalesce(s.tags, []::VARCHAR[]) AS cust_tags, a.group_uuid,
    coalesce(g.tags, []::VARCHAR[]) AS group_tags
FROM a
LEFT JOIN snapshot s ON s.exec_date = a.exec_date AND s.cust_uuid = a.cust_uuid
LEFT JOIN group_catalog g ON g.group_uuid = a.group_uuid AND a.overlap > 0
