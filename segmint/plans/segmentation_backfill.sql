-- The log rows of every feed date the ledger does not hold unfinished (DuckDB dialect).
SELECT * FROM (
-- include: _audit
) WHERE exec_date NOT IN (SELECT exec_date FROM run_ledger WHERE NOT status)
