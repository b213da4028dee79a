-- The daily job's log rows for 2024-03-15, which runs unless the ledger holds it unfinished (DuckDB dialect).
SELECT * FROM (
-- include: _audit
) WHERE exec_date = '20240315'
  AND NOT EXISTS (SELECT 1 FROM run_ledger WHERE exec_date = '20240315' AND NOT status)
