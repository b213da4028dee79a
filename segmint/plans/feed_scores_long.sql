-- One row per feed row, tag and score (DuckDB dialect).
WITH feed_scores AS (
-- include: feed_scores
)
UNPIVOT feed_scores ON COLUMNS(* EXCLUDE (exec_date, cust_uuid)) INTO NAME tag_name VALUE value
