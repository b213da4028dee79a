-- Copies of each distinct valid (user_text, system_text) request (DuckDB dialect).
SELECT user_text, system_text, count(*) AS copies
FROM (
-- include: request_check
) WHERE valid
GROUP BY user_text, system_text
