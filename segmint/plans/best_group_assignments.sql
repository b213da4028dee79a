-- Best group per tagged customer of 2024-03-15 (DuckDB dialect).
SELECT * FROM (
-- include: _assignments
) WHERE exec_date = '20240315'
