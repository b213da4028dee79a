-- Customers whose segment late rows change, per date (DuckDB dialect).
WITH customer_feed_all AS (SELECT * FROM customer_feed),
late_dates AS (
    SELECT DISTINCT feed_date FROM customer_feed WHERE strftime(landed_at + INTERVAL 8 HOUR, '%Y%m%d') > feed_date
),
final AS (
-- include: _assignments
),
on_time AS (
    WITH customer_feed AS (
        SELECT * FROM customer_feed_all WHERE strftime(landed_at + INTERVAL 8 HOUR, '%Y%m%d') <= feed_date
    )
    SELECT * FROM (
-- include: _assignments
    )
)
SELECT f.exec_date, o.exec_date IS NOT NULL AS was_tagged, o.group_uuid AS on_time_group, f.group_uuid AS final_group, count(*) AS customers
FROM final f LEFT JOIN on_time o ON f.exec_date = o.exec_date AND f.cust_uuid IS NOT DISTINCT FROM o.cust_uuid
WHERE f.exec_date IN (SELECT feed_date FROM late_dates)
  AND (o.exec_date IS NULL OR f.group_uuid IS DISTINCT FROM o.group_uuid)
GROUP BY ALL
