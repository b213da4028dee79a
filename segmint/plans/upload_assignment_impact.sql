-- Customers of 2024-03-15 that the 2024-03-11 09:55 UTC upload would move between segments (DuckDB dialect).
WITH refreshed AS (
-- include: refresh_group_catalog
),
old AS (
-- include: _assignments
),
new AS (
    WITH group_catalog AS (SELECT * FROM refreshed)
    SELECT * FROM (
-- include: _assignments
    )
)
SELECT o.exec_date, o.group_uuid AS old_group, n.group_uuid AS new_group, count(*) AS customers
FROM old o JOIN new n ON o.exec_date = n.exec_date AND o.cust_uuid IS NOT DISTINCT FROM n.cust_uuid
WHERE o.exec_date = '20240315' AND o.group_uuid IS DISTINCT FROM n.group_uuid GROUP BY ALL
