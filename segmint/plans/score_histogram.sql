-- Rows per date, pass-through score column and bucket of 100 (DuckDB dialect).
WITH src AS (
    SELECT feed_date AS exec_date, "MY_ECSHOPPER", "MY_GAMING", "MY_3C", "MY_FOODIE", "MY_CVS", "MY_HYPERMARKET", "MY_SHOPPINGMALL", "MY_BUDGETITEM", "MY_TRAVELER", "MY_PRICESENSITIVE", "MY_MILEAGE", "MY_HIGHSPENDING", "MY_POTENTIAL_FUND", "MY_POTENTIAL_WHOLELIFEINSURANCE", "MY_POTENTIAL_INVESTINSURANCE", "MY_POTENTIAL_GENERALINSURANCE", "MY_POTENTIAL_IFX", "MY_POTENTIAL_IFXFD", "MY_POTENTIAL_INSTALLMENT", "MY_POTENTIAL_MOBILEPAYMENT", "MY_TWDSTEADYINCOME", "MY_LARGEINCOMECURRENTMONTH", "MY_TWDINCOMEINCREASE", "MY_TWDINCOMEDECREASE", "MY_FUNDINVESTINCREASE", "MY_FUNDINVESTDECREASE", "MY_HIGHDIVIDEND", "MY_HIGHFREQTRADING" FROM customer_feed
),
long AS (
    SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR column_name IN ("MY_ECSHOPPER", "MY_GAMING", "MY_3C", "MY_FOODIE", "MY_CVS", "MY_HYPERMARKET", "MY_SHOPPINGMALL", "MY_BUDGETITEM", "MY_TRAVELER", "MY_PRICESENSITIVE", "MY_MILEAGE", "MY_HIGHSPENDING", "MY_POTENTIAL_FUND", "MY_POTENTIAL_WHOLELIFEINSURANCE", "MY_POTENTIAL_INVESTINSURANCE", "MY_POTENTIAL_GENERALINSURANCE", "MY_POTENTIAL_IFX", "MY_POTENTIAL_IFXFD", "MY_POTENTIAL_INSTALLMENT", "MY_POTENTIAL_MOBILEPAYMENT", "MY_TWDSTEADYINCOME", "MY_LARGEINCOMECURRENTMONTH", "MY_TWDINCOMEINCREASE", "MY_TWDINCOMEDECREASE", "MY_FUNDINVESTINCREASE", "MY_FUNDINVESTDECREASE", "MY_HIGHDIVIDEND", "MY_HIGHFREQTRADING"))
)
SELECT exec_date, column_name,
    CAST(CASE WHEN value IS NULL THEN NULL WHEN value < 0 THEN -1 WHEN value < 1000 THEN value // 100
         WHEN value = 1000 THEN 10 ELSE 11 END AS BIGINT) AS bucket,
    count(*) AS rows
FROM long GROUP BY ALL
