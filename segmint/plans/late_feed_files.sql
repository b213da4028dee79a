-- Feed files whose local (UTC+8) landing date is after their business date (DuckDB dialect).
WITH per_file AS (
    SELECT source_file, feed_date AS exec_date, landed_at, count(*) AS rows
    FROM customer_feed GROUP BY ALL
)
SELECT source_file, exec_date, landed_at,
    CAST(date_diff('day', CAST(strptime(exec_date, '%Y%m%d') AS DATE),
        CAST(CAST(landed_at AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE)) AS BIGINT) AS days_late,
    rows
FROM per_file
WHERE CAST(CAST(landed_at AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) > CAST(strptime(exec_date, '%Y%m%d') AS DATE)
