-- Share of NULLs in every feed column per date (DuckDB dialect).
WITH per_date AS (
    SELECT feed_date AS exec_date, count(*) AS rows,
    count(*) - count("IDENTIFIER_ID") AS "IDENTIFIER_ID",
    count(*) - count("MY_NEWPARENT") AS "MY_NEWPARENT",
    count(*) - count("MY_ELDERLY") AS "MY_ELDERLY",
    count(*) - count("MY_LANDLORD") AS "MY_LANDLORD",
    count(*) - count("MY_SOCIALITE") AS "MY_SOCIALITE",
    count(*) - count("MY_ENTREPRENEUR") AS "MY_ENTREPRENEUR",
    count(*) - count("MY_HWHITECOLLAR") AS "MY_HWHITECOLLAR",
    count(*) - count("MY_WUSHIH") AS "MY_WUSHIH",
    count(*) - count("MY_PUBLICSERVANT") AS "MY_PUBLICSERVANT",
    count(*) - count("MY_FINANCEELITE") AS "MY_FINANCEELITE",
    count(*) - count("MY_TECHELITE") AS "MY_TECHELITE",
    count(*) - count("MY_VIPHEIR") AS "MY_VIPHEIR",
    count(*) - count("MY_VIPRELATIVE") AS "MY_VIPRELATIVE",
    count(*) - count("MY_LOWSPENDING") AS "MY_LOWSPENDING",
    count(*) - count("MY_WEALTHLEVEL") AS "MY_WEALTHLEVEL",
    count(*) - count("MY_ECSHOPPER") AS "MY_ECSHOPPER",
    count(*) - count("MY_GAMING") AS "MY_GAMING",
    count(*) - count("MY_3C") AS "MY_3C",
    count(*) - count("MY_FOODIE") AS "MY_FOODIE",
    count(*) - count("MY_CVS") AS "MY_CVS",
    count(*) - count("MY_HYPERMARKET") AS "MY_HYPERMARKET",
    count(*) - count("MY_SHOPPINGMALL") AS "MY_SHOPPINGMALL",
    count(*) - count("MY_BUDGETITEM") AS "MY_BUDGETITEM",
    count(*) - count("MY_TRAVELER") AS "MY_TRAVELER",
    count(*) - count("MY_PRICESENSITIVE") AS "MY_PRICESENSITIVE",
    count(*) - count("MY_MILEAGE") AS "MY_MILEAGE",
    count(*) - count("MY_HIGHSPENDING") AS "MY_HIGHSPENDING",
    count(*) - count("MY_POTENTIAL_FUND") AS "MY_POTENTIAL_FUND",
    count(*) - count("MY_POTENTIAL_WHOLELIFEINSURANCE") AS "MY_POTENTIAL_WHOLELIFEINSURANCE",
    count(*) - count("MY_POTENTIAL_INVESTINSURANCE") AS "MY_POTENTIAL_INVESTINSURANCE",
    count(*) - count("MY_POTENTIAL_GENERALINSURANCE") AS "MY_POTENTIAL_GENERALINSURANCE",
    count(*) - count("MY_POTENTIAL_IFX") AS "MY_POTENTIAL_IFX",
    count(*) - count("MY_POTENTIAL_IFXFD") AS "MY_POTENTIAL_IFXFD",
    count(*) - count("MY_POTENTIAL_INSTALLMENT") AS "MY_POTENTIAL_INSTALLMENT",
    count(*) - count("MY_POTENTIAL_MOBILEPAYMENT") AS "MY_POTENTIAL_MOBILEPAYMENT",
    count(*) - count("MY_TWDSTEADYINCOME") AS "MY_TWDSTEADYINCOME",
    count(*) - count("MY_LARGEINCOMECURRENTMONTH") AS "MY_LARGEINCOMECURRENTMONTH",
    count(*) - count("MY_TWDINCOMEINCREASE") AS "MY_TWDINCOMEINCREASE",
    count(*) - count("MY_TWDINCOMEDECREASE") AS "MY_TWDINCOMEDECREASE",
    count(*) - count("MY_FUNDINVESTINCREASE") AS "MY_FUNDINVESTINCREASE",
    count(*) - count("MY_FUNDINVESTDECREASE") AS "MY_FUNDINVESTDECREASE",
    count(*) - count("MY_HIGHDIVIDEND") AS "MY_HIGHDIVIDEND",
    count(*) - count("MY_HIGHFREQTRADING") AS "MY_HIGHFREQTRADING",
    count(*) - count("I_DONTMKT") AS "I_DONTMKT",
    count(*) - count("I_MKTBLACKLIST") AS "I_MKTBLACKLIST",
    count(*) - count("I_NOINSTALLMENT") AS "I_NOINSTALLMENT",
    count(*) - count("I_SALARYACCT") AS "I_SALARYACCT",
    count(*) - count("I_CCPREAPPROVE") AS "I_CCPREAPPROVE",
    count(*) - count("I_YOUTH") AS "I_YOUTH",
    count(*) - count("I_VIP") AS "I_VIP",
    count(*) - count("I_FA") AS "I_FA",
    count(*) - count("I_BDMONTH") AS "I_BDMONTH",
    count(*) - count("P_LIFEINSURANCE") AS "P_LIFEINSURANCE",
    count(*) - count("P_CASHADVANCE") AS "P_CASHADVANCE",
    count(*) - count("P_INSTALLMENT") AS "P_INSTALLMENT",
    count(*) - count("P_REVOLVINGCREDIT") AS "P_REVOLVINGCREDIT",
    count(*) - count("P_CUBECARD") AS "P_CUBECARD",
    count(*) - count("P_WORLDCARD") AS "P_WORLDCARD",
    count(*) - count("P_STOCKACCT") AS "P_STOCKACCT",
    count(*) - count("P_STOCKTRX") AS "P_STOCKTRX",
    count(*) - count("P_ACCOUNT") AS "P_ACCOUNT",
    count(*) - count("P_LOAN") AS "P_LOAN",
    count(*) - count("P_POTENTIALBORROWER") AS "P_POTENTIALBORROWER",
    count(*) - count("P_XYZCOUPONLTD") AS "P_XYZCOUPONLTD",
    count(*) - count("P_MISSIONWALL") AS "P_MISSIONWALL",
    count(*) - count("P_LINELINKED") AS "P_LINELINKED",
    count(*) - count("PRODUCT_CCSPENDINGLAST30D") AS "PRODUCT_CCSPENDINGLAST30D",
    count(*) - count("CALL_CCTRXLIST") AS "CALL_CCTRXLIST",
    count(*) - count("CALL_CCLOST") AS "CALL_CCLOST",
    count(*) - count("CALL_CCTRXDISPUTE") AS "CALL_CCTRXDISPUTE",
    count(*) - count("CALL_CCBILL") AS "CALL_CCBILL",
    count(*) - count("CALL_CCLIMIT") AS "CALL_CCLIMIT",
    count(*) - count("CALL_CCLIMITRAISE") AS "CALL_CCLIMITRAISE",
    count(*) - count("CALL_NOLEVEL4RECORD") AS "CALL_NOLEVEL4RECORD"
    FROM customer_feed GROUP BY feed_date
),
long AS (
    UNPIVOT per_date ON COLUMNS(* EXCLUDE (exec_date, rows)) INTO NAME column_name VALUE nulls
)
SELECT exec_date, column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
    CAST(nulls AS DOUBLE) / rows AS null_share
FROM long
