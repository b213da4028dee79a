-- Customers of 2024-03-15 whose positive best overlap several groups reach (DuckDB dialect).
WITH o AS (
    SELECT * FROM (
-- include: _overlaps
    ) WHERE exec_date = '20240315'
),
top AS (SELECT exec_date, cust_uuid, max(overlap) AS overlap FROM o GROUP BY ALL)
SELECT t.exec_date, t.cust_uuid, t.overlap, count(DISTINCT o.group_uuid) + max((o.group_uuid IS NULL)::BIGINT) AS tied_groups, min(o.group_uuid) AS chosen
FROM top t JOIN o ON o.exec_date = t.exec_date AND o.cust_uuid IS NOT DISTINCT FROM t.cust_uuid AND o.overlap = t.overlap
WHERE t.overlap >= 1
GROUP BY ALL
HAVING count(DISTINCT o.group_uuid) + max((o.group_uuid IS NULL)::BIGINT) >= 2
