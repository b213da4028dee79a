-- Ledger state of every feed date (DuckDB dialect).
SELECT d.exec_date,
    CASE WHEN l.status IS NULL THEN 'missing' WHEN l.status THEN 'finished' ELSE 'started' END AS state
FROM (SELECT DISTINCT feed_date AS exec_date FROM customer_feed) d
LEFT JOIN run_ledger l USING (exec_date)
