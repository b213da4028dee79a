-- Pass-through score values outside 0 to 1000 per date and column (DuckDB dialect).
WITH long AS (
    UNPIVOT (SELECT feed_date AS exec_date, "MY_ECSHOPPER", "MY_GAMING", "MY_3C", "MY_FOODIE", "MY_CVS", "MY_HYPERMARKET", "MY_SHOPPINGMALL", "MY_BUDGETITEM", "MY_TRAVELER", "MY_PRICESENSITIVE", "MY_MILEAGE", "MY_HIGHSPENDING", "MY_POTENTIAL_FUND", "MY_POTENTIAL_WHOLELIFEINSURANCE", "MY_POTENTIAL_INVESTINSURANCE", "MY_POTENTIAL_GENERALINSURANCE", "MY_POTENTIAL_IFX", "MY_POTENTIAL_IFXFD", "MY_POTENTIAL_INSTALLMENT", "MY_POTENTIAL_MOBILEPAYMENT", "MY_TWDSTEADYINCOME", "MY_LARGEINCOMECURRENTMONTH", "MY_TWDINCOMEINCREASE", "MY_TWDINCOMEDECREASE", "MY_FUNDINVESTINCREASE", "MY_FUNDINVESTDECREASE", "MY_HIGHDIVIDEND", "MY_HIGHFREQTRADING" FROM customer_feed)
    ON COLUMNS(* EXCLUDE (exec_date)) INTO NAME column_name VALUE value
)
SELECT exec_date, column_name,
    count(*) FILTER (WHERE value < 0) AS below,
    count(*) FILTER (WHERE value > 1000) AS above,
    max(value) AS max_value
FROM long GROUP BY ALL
HAVING count(*) FILTER (WHERE value < 0 OR value > 1000) > 0
