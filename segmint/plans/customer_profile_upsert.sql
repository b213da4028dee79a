-- One profile row per non-NULL customer id over the whole feed (DuckDB dialect).
SELECT IDENTIFIER_ID AS cust_uuid, min(feed_date) AS first_date, max(feed_date) AS last_date,
    CAST(count(DISTINCT feed_date) AS BIGINT) AS days_present,
    arg_max(source_file, (feed_date, landed_at, source_file)) AS last_file
FROM customer_feed WHERE IDENTIFIER_ID IS NOT NULL GROUP BY ALL
