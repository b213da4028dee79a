-- Customers and mean overlap per feed date and group (DuckDB dialect).
SELECT exec_date, group_uuid, count(*) AS customers, avg(overlap) AS avg_overlap
FROM (
-- include: _assignments
) GROUP BY ALL
