-- Log rows of the newest finished date, matched against the current catalog (DuckDB dialect).
SELECT * FROM (
-- include: _audit
) WHERE exec_date = (SELECT max(exec_date) FROM run_ledger WHERE status)
