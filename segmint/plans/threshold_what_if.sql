-- Customers holding each tag under the stored rules and with pass-through
-- thresholds lowered by 100 (DuckDB dialect).
WITH feed_scores AS (
-- include: feed_scores
),
scores_long AS (
    UNPIVOT feed_scores ON COLUMNS(* EXCLUDE (exec_date, cust_uuid)) INTO NAME tag_name VALUE value
),
rules AS (
    SELECT tag_name, threshold, enabled, 'current' AS rule_set FROM tag_rules
    UNION ALL
    SELECT tag_name, CASE WHEN tag_name IN ('MY_ECSHOPPER', 'MY_GAMING', 'MY_3C', 'MY_FOODIE', 'MY_CVS', 'MY_HYPERMARKET', 'MY_SHOPPINGMALL', 'MY_BUDGETITEM', 'MY_TRAVELER', 'MY_PRICESENSITIVE', 'MY_MILEAGE', 'MY_HIGHSPENDING', 'MY_POTENTIAL_FUND', 'MY_POTENTIAL_WHOLELIFEINSURANCE', 'MY_POTENTIAL_INVESTINSURANCE', 'MY_POTENTIAL_GENERALINSURANCE', 'MY_POTENTIAL_IFX', 'MY_POTENTIAL_IFXFD', 'MY_POTENTIAL_INSTALLMENT', 'MY_POTENTIAL_MOBILEPAYMENT', 'MY_TWDSTEADYINCOME', 'MY_LARGEINCOMECURRENTMONTH', 'MY_TWDINCOMEINCREASE', 'MY_TWDINCOMEDECREASE', 'MY_FUNDINVESTINCREASE', 'MY_FUNDINVESTDECREASE', 'MY_HIGHDIVIDEND', 'MY_HIGHFREQTRADING') THEN threshold - 100 ELSE threshold END, enabled, 'proposed'
    FROM tag_rules
),
held AS (
    SELECT DISTINCT l.exec_date, l.cust_uuid, l.tag_name, r.rule_set
    FROM scores_long l JOIN rules r ON l.tag_name = r.tag_name
    WHERE r.enabled AND r.threshold IS NOT NULL AND l.value >= r.threshold
)
SELECT exec_date, tag_name,
    CAST(count(*) FILTER (WHERE rule_set = 'current') AS BIGINT) AS current,
    CAST(count(*) FILTER (WHERE rule_set = 'proposed') AS BIGINT) AS proposed
FROM held GROUP BY ALL
