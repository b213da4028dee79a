-- Per feed date: rows, files, NULL ids, distinct ids, repeated-id rows,
-- exact duplicate rows and late files (DuckDB dialect).
WITH per_id AS (
    SELECT feed_date, IDENTIFIER_ID AS id, count(*) AS n FROM customer_feed GROUP BY ALL
),
ids AS (
    SELECT feed_date, sum(n) AS rows,
        sum(CASE WHEN id IS NULL THEN n ELSE 0 END) AS null_ids,
        count(id) AS distinct_ids,
        sum(CASE WHEN id IS NOT NULL AND n > 1 THEN n ELSE 0 END) AS repeated_id_rows
    FROM per_id GROUP BY ALL
),
files AS (
    SELECT feed_date, count(DISTINCT source_file) AS files,
        count(DISTINCT CASE WHEN CAST(CAST(landed_at AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE)
            > CAST(strptime(feed_date, '%Y%m%d') AS DATE) THEN source_file END) AS late_files
    FROM customer_feed GROUP BY ALL
),
row_counts AS (SELECT *, count(*) AS n FROM customer_feed GROUP BY ALL),
dups AS (SELECT feed_date, sum(n - 1) AS exact_duplicate_rows FROM row_counts GROUP BY ALL)
SELECT i.feed_date AS exec_date,
    CAST(i.rows AS BIGINT) AS rows, CAST(f.files AS BIGINT) AS files,
    CAST(i.null_ids AS BIGINT) AS null_ids, CAST(i.distinct_ids AS BIGINT) AS distinct_ids,
    CAST(i.repeated_id_rows AS BIGINT) AS repeated_id_rows,
    CAST(d.exact_duplicate_rows AS BIGINT) AS exact_duplicate_rows,
    CAST(f.late_files AS BIGINT) AS late_files
FROM ids i JOIN files f USING (feed_date) JOIN dups d USING (feed_date)
