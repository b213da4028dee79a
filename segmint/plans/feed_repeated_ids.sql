-- Ids on more than one row of a feed date, with distinct rows (74 feed
-- columns) and files (DuckDB dialect).
SELECT feed_date AS exec_date, IDENTIFIER_ID AS cust_uuid,
    count(*) AS rows,
    count(DISTINCT ("IDENTIFIER_ID", "MY_NEWPARENT", "MY_ELDERLY", "MY_LANDLORD", "MY_SOCIALITE", "MY_ENTREPRENEUR", "MY_HWHITECOLLAR", "MY_WUSHIH", "MY_PUBLICSERVANT", "MY_FINANCEELITE", "MY_TECHELITE", "MY_VIPHEIR", "MY_VIPRELATIVE", "MY_LOWSPENDING", "MY_WEALTHLEVEL", "MY_ECSHOPPER", "MY_GAMING", "MY_3C", "MY_FOODIE", "MY_CVS", "MY_HYPERMARKET", "MY_SHOPPINGMALL", "MY_BUDGETITEM", "MY_TRAVELER", "MY_PRICESENSITIVE", "MY_MILEAGE", "MY_HIGHSPENDING", "MY_POTENTIAL_FUND", "MY_POTENTIAL_WHOLELIFEINSURANCE", "MY_POTENTIAL_INVESTINSURANCE", "MY_POTENTIAL_GENERALINSURANCE", "MY_POTENTIAL_IFX", "MY_POTENTIAL_IFXFD", "MY_POTENTIAL_INSTALLMENT", "MY_POTENTIAL_MOBILEPAYMENT", "MY_TWDSTEADYINCOME", "MY_LARGEINCOMECURRENTMONTH", "MY_TWDINCOMEINCREASE", "MY_TWDINCOMEDECREASE", "MY_FUNDINVESTINCREASE", "MY_FUNDINVESTDECREASE", "MY_HIGHDIVIDEND", "MY_HIGHFREQTRADING", "I_DONTMKT", "I_MKTBLACKLIST", "I_NOINSTALLMENT", "I_SALARYACCT", "I_CCPREAPPROVE", "I_YOUTH", "I_VIP", "I_FA", "I_BDMONTH", "P_LIFEINSURANCE", "P_CASHADVANCE", "P_INSTALLMENT", "P_REVOLVINGCREDIT", "P_CUBECARD", "P_WORLDCARD", "P_STOCKACCT", "P_STOCKTRX", "P_ACCOUNT", "P_LOAN", "P_POTENTIALBORROWER", "P_XYZCOUPONLTD", "P_MISSIONWALL", "P_LINELINKED", "PRODUCT_CCSPENDINGLAST30D", "CALL_CCTRXLIST", "CALL_CCLOST", "CALL_CCTRXDISPUTE", "CALL_CCBILL", "CALL_CCLIMIT", "CALL_CCLIMITRAISE", "CALL_NOLEVEL4RECORD")) AS distinct_rows,
    count(DISTINCT source_file) AS files
FROM customer_feed
WHERE IDENTIFIER_ID IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
