-- Scores that reach an enabled threshold of their tag (DuckDB dialect).
SELECT l.*, r.threshold FROM (
-- include: feed_scores_long
) l JOIN tag_rules r ON l.tag_name = r.tag_name WHERE r.enabled AND l.value >= r.threshold
