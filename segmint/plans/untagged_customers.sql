-- Feed customers per date (NULL as one id) against tagged customers (DuckDB dialect).
WITH snapshot AS (
-- include: customer_tags
),
feed AS (
    SELECT feed_date AS exec_date,
        count(DISTINCT IDENTIFIER_ID) + max(CASE WHEN IDENTIFIER_ID IS NULL THEN 1 ELSE 0 END) AS feed_customers
    FROM customer_feed GROUP BY ALL
),
tagged AS (SELECT exec_date, count(*) AS tagged FROM snapshot GROUP BY ALL)
SELECT exec_date, CAST(feed_customers AS BIGINT) AS feed_customers,
    CAST(coalesce(tagged, 0) AS BIGINT) AS tagged,
    CAST(feed_customers - coalesce(tagged, 0) AS BIGINT) AS untagged
FROM feed LEFT JOIN tagged USING (exec_date)
