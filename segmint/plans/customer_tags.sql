-- Daily tag snapshot (DuckDB dialect): every passing (score, rule) pair of a
-- customer and date, gathered into one array sorted in binary order.
WITH feed_scores AS (
-- include: feed_scores
),
scores_long AS (
    UNPIVOT feed_scores ON COLUMNS(* EXCLUDE (exec_date, cust_uuid))
    INTO NAME tag_name VALUE value
),
passing AS (
    SELECT l.exec_date, l.cust_uuid, l.tag_name, l.value, r.threshold
    FROM scores_long l JOIN tag_rules r ON l.tag_name = r.tag_name
    WHERE r.enabled AND r.threshold IS NOT NULL AND l.value >= r.threshold
)
SELECT exec_date, cust_uuid, list_sort(list(tag_name)) AS tags
FROM passing
GROUP BY exec_date, cust_uuid
