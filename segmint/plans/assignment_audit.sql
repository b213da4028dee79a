-- Assignment log rows of 2024-03-15 (DuckDB dialect).
SELECT * FROM (
-- include: _audit
) WHERE exec_date = '20240315'
