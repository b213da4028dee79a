-- Feed rows to the 67 tag scores (DuckDB dialect).
SELECT
    feed_date AS exec_date,
    IDENTIFIER_ID AS cust_uuid,
    CAST(CASE WHEN lower(MY_NEWPARENT) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_NEWPARENT",
    CAST(CASE WHEN lower(MY_ELDERLY) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_ELDERLY",
    CAST(CASE WHEN lower(MY_LANDLORD) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_LANDLORD",
    CAST(CASE WHEN lower(MY_SOCIALITE) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_SOCIALITE",
    CAST(CASE WHEN lower(MY_ENTREPRENEUR) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_ENTREPRENEUR",
    CAST(CASE WHEN lower(MY_HWHITECOLLAR) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_HWHITECOLLAR",
    CAST(CASE WHEN lower(MY_WUSHIH) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_WUSHIH",
    CAST(CASE WHEN lower(MY_PUBLICSERVANT) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_PUBLICSERVANT",
    CAST(CASE WHEN lower(MY_FINANCEELITE) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_FINANCEELITE",
    CAST(CASE WHEN lower(MY_TECHELITE) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_TECHELITE",
    CAST(CASE WHEN lower(MY_VIPHEIR) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_VIPHEIR",
    CAST(CASE WHEN lower(MY_VIPRELATIVE) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_VIPRELATIVE",
    CAST(CASE WHEN lower(MY_LOWSPENDING) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "MY_LOWSPENDING",
    CAST(CASE WHEN lower(I_DONTMKT) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "I_DONTMKT",
    CAST(CASE WHEN lower(I_MKTBLACKLIST) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "I_MKTBLACKLIST",
    CAST(CASE WHEN lower(I_NOINSTALLMENT) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "I_NOINSTALLMENT",
    CAST(CASE WHEN lower(I_SALARYACCT) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "I_SALARYACCT",
    CAST(CASE WHEN lower(I_CCPREAPPROVE) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "I_CCPREAPPROVE",
    CAST(CASE WHEN lower(I_FA) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "I_FA",
    CAST(CASE WHEN lower(P_CASHADVANCE) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "P_CASHADVANCE",
    CAST(CASE WHEN lower(P_INSTALLMENT) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "P_INSTALLMENT",
    CAST(CASE WHEN lower(P_REVOLVINGCREDIT) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "P_REVOLVINGCREDIT",
    CAST(CASE WHEN lower(P_CUBECARD) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "P_CUBECARD",
    CAST(CASE WHEN lower(P_CUBECARD) = 'true' THEN 0 ELSE 1000 END AS BIGINT) AS "P_CUBECARD_NA",
    CAST(CASE WHEN lower(P_WORLDCARD) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "P_WORLDCARD",
    CAST(CASE WHEN lower(P_WORLDCARD) = 'true' THEN 0 ELSE 1000 END AS BIGINT) AS "P_WORLDCARD_NA",
    CAST(CASE WHEN lower(P_STOCKTRX) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "P_STOCKTRX",
    CAST(CASE WHEN lower(P_POTENTIALBORROWER) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "P_POTENTIALBORROWER",
    CAST(CASE WHEN lower(P_LINELINKED) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "P_LINELINKED",
    CAST(CASE WHEN lower(CALL_CCTRXLIST) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "CALL_CCTRXLIST",
    CAST(CASE WHEN lower(CALL_CCLOST) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "CALL_CCLOST",
    CAST(CASE WHEN lower(CALL_CCTRXDISPUTE) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "CALL_CCTRXDISPUTE",
    CAST(CASE WHEN lower(CALL_CCBILL) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "CALL_CCBILL",
    CAST(CASE WHEN lower(CALL_CCLIMIT) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "CALL_CCLIMIT",
    CAST(CASE WHEN lower(CALL_CCLIMITRAISE) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "CALL_CCLIMITRAISE",
    CAST(CASE WHEN lower(CALL_NOLEVEL4RECORD) = 'true' THEN 1000 ELSE 0 END AS BIGINT) AS "CALL_NOLEVEL4RECORD",
    CAST(CASE WHEN I_YOUTH = 'UNDER25' THEN 1000 ELSE 0 END AS BIGINT) AS "I_YOUTH",
    CAST(CASE WHEN I_VIP IN ('H', 'V', 'S') THEN 1000 ELSE 0 END AS BIGINT) AS "I_VIP",
    CAST(CASE WHEN P_XYZCOUPONLTD IS NOT NULL THEN 1000 ELSE 0 END AS BIGINT) AS "P_XYZCouponLTD",
    CAST(MY_ECSHOPPER AS BIGINT) AS "MY_ECSHOPPER",
    CAST(MY_GAMING AS BIGINT) AS "MY_GAMING",
    CAST(MY_3C AS BIGINT) AS "MY_3C",
    CAST(MY_FOODIE AS BIGINT) AS "MY_FOODIE",
    CAST(MY_CVS AS BIGINT) AS "MY_CVS",
    CAST(MY_HYPERMARKET AS BIGINT) AS "MY_HYPERMARKET",
    CAST(MY_SHOPPINGMALL AS BIGINT) AS "MY_SHOPPINGMALL",
    CAST(MY_BUDGETITEM AS BIGINT) AS "MY_BUDGETITEM",
    CAST(MY_TRAVELER AS BIGINT) AS "MY_TRAVELER",
    CAST(MY_PRICESENSITIVE AS BIGINT) AS "MY_PRICESENSITIVE",
    CAST(MY_MILEAGE AS BIGINT) AS "MY_MILEAGE",
    CAST(MY_HIGHSPENDING AS BIGINT) AS "MY_HIGHSPENDING",
    CAST(MY_POTENTIAL_FUND AS BIGINT) AS "MY_POTENTIAL_FUND",
    CAST(MY_POTENTIAL_WHOLELIFEINSURANCE AS BIGINT) AS "MY_POTENTIAL_WHOLELIFEINSURANCE",
    CAST(MY_POTENTIAL_INVESTINSURANCE AS BIGINT) AS "MY_POTENTIAL_INVESTINSURANCE",
    CAST(MY_POTENTIAL_GENERALINSURANCE AS BIGINT) AS "MY_POTENTIAL_GENERALINSURANCE",
    CAST(MY_POTENTIAL_IFX AS BIGINT) AS "MY_POTENTIAL_IFX",
    CAST(MY_POTENTIAL_IFXFD AS BIGINT) AS "MY_POTENTIAL_IFXFD",
    CAST(MY_POTENTIAL_INSTALLMENT AS BIGINT) AS "MY_POTENTIAL_INSTALLMENT",
    CAST(MY_POTENTIAL_MOBILEPAYMENT AS BIGINT) AS "MY_POTENTIAL_MOBILEPAYMENT",
    CAST(MY_TWDSTEADYINCOME AS BIGINT) AS "MY_TWDSTEADYINCOME",
    CAST(MY_LARGEINCOMECURRENTMONTH AS BIGINT) AS "MY_LARGEINCOMECURRENTMONTH",
    CAST(MY_TWDINCOMEINCREASE AS BIGINT) AS "MY_TWDINCOMEINCREASE",
    CAST(MY_TWDINCOMEDECREASE AS BIGINT) AS "MY_TWDINCOMEDECREASE",
    CAST(MY_FUNDINVESTINCREASE AS BIGINT) AS "MY_FUNDINVESTINCREASE",
    CAST(MY_FUNDINVESTDECREASE AS BIGINT) AS "MY_FUNDINVESTDECREASE",
    CAST(MY_HIGHDIVIDEND AS BIGINT) AS "MY_HIGHDIVIDEND",
    CAST(MY_HIGHFREQTRADING AS BIGINT) AS "MY_HIGHFREQTRADING"
FROM customer_feed
