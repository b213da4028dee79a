-- Segments of each customer as periods of successive feed dates (DuckDB dialect).
WITH a AS (
-- include: _assignments
),
dates AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT feed_date AS d FROM customer_feed)),
marked AS (
    SELECT a.cust_uuid, a.group_uuid, a.exec_date, dates.n,
        CASE WHEN lag(dates.n) OVER w = dates.n - 1 AND lag(a.group_uuid) OVER w IS NOT DISTINCT FROM a.group_uuid THEN 0 ELSE 1 END AS starts
    FROM a JOIN dates ON a.exec_date = dates.d WHERE a.cust_uuid IS NOT NULL
    WINDOW w AS (PARTITION BY a.cust_uuid ORDER BY dates.n)
),
periods AS (SELECT *, sum(starts) OVER (PARTITION BY cust_uuid ORDER BY n) AS period FROM marked)
SELECT cust_uuid, any_value(group_uuid) AS group_uuid, min(exec_date) AS from_date, max(exec_date) AS to_date,
    count(*) AS dates, max(exec_date) = (SELECT max(d) FROM dates) AS is_current
FROM periods GROUP BY cust_uuid, period
