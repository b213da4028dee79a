-- Feed dates missing from the ledger or stuck unfinished (DuckDB dialect).
SELECT d.exec_date, CASE WHEN l.status IS NULL THEN 'missing' ELSE 'stuck' END AS state, d.rows
FROM (SELECT feed_date AS exec_date, count(*) AS rows FROM customer_feed GROUP BY ALL) d
LEFT JOIN run_ledger l USING (exec_date)
WHERE l.status IS NULL OR NOT l.status
