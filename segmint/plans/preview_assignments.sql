-- The first ten assignments of 2024-03-15 by customer id, NULL last (DuckDB dialect).
SELECT * FROM (
-- include: _assignments
) WHERE exec_date = '20240315'
ORDER BY cust_uuid ASC NULLS LAST
LIMIT 10
