-- The newest finished date of the run ledger (DuckDB dialect).
SELECT max(exec_date) AS exec_date FROM run_ledger WHERE status HAVING max(exec_date) IS NOT NULL
