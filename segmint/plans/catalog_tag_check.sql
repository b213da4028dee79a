-- Padding, unknown names, repeats and NULLs of each catalog row's tags (DuckDB dialect).
WITH t AS (
    SELECT group_uuid, tags,
        list_transform(tags, lambda x: regexp_replace(x, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS trimmed
    FROM group_catalog
)
SELECT group_uuid, tags IS NULL AS tags_null,
    CAST(coalesce(len(tags), 0) AS BIGINT) AS elements,
    CAST(coalesce(len(list_filter(list_zip(tags, trimmed), lambda z: z[1] <> z[2])), 0) AS BIGINT) AS padded,
    CAST(coalesce(len(list_filter(trimmed, lambda x: x IS NULL OR NOT list_contains(['MY_NEWPARENT', 'MY_ELDERLY', 'MY_LANDLORD', 'MY_SOCIALITE', 'MY_ENTREPRENEUR', 'MY_HWHITECOLLAR', 'MY_WUSHIH', 'MY_PUBLICSERVANT', 'MY_FINANCEELITE', 'MY_TECHELITE', 'MY_VIPHEIR', 'MY_VIPRELATIVE', 'MY_LOWSPENDING', 'I_DONTMKT', 'I_MKTBLACKLIST', 'I_NOINSTALLMENT', 'I_SALARYACCT', 'I_CCPREAPPROVE', 'I_FA', 'P_CASHADVANCE', 'P_INSTALLMENT', 'P_REVOLVINGCREDIT', 'P_CUBECARD', 'P_CUBECARD_NA', 'P_WORLDCARD', 'P_WORLDCARD_NA', 'P_STOCKTRX', 'P_POTENTIALBORROWER', 'P_LINELINKED', 'CALL_CCTRXLIST', 'CALL_CCLOST', 'CALL_CCTRXDISPUTE', 'CALL_CCBILL', 'CALL_CCLIMIT', 'CALL_CCLIMITRAISE', 'CALL_NOLEVEL4RECORD', 'I_YOUTH', 'I_VIP', 'P_XYZCouponLTD', 'MY_ECSHOPPER', 'MY_GAMING', 'MY_3C', 'MY_FOODIE', 'MY_CVS', 'MY_HYPERMARKET', 'MY_SHOPPINGMALL', 'MY_BUDGETITEM', 'MY_TRAVELER', 'MY_PRICESENSITIVE', 'MY_MILEAGE', 'MY_HIGHSPENDING', 'MY_POTENTIAL_FUND', 'MY_POTENTIAL_WHOLELIFEINSURANCE', 'MY_POTENTIAL_INVESTINSURANCE', 'MY_POTENTIAL_GENERALINSURANCE', 'MY_POTENTIAL_IFX', 'MY_POTENTIAL_IFXFD', 'MY_POTENTIAL_INSTALLMENT', 'MY_POTENTIAL_MOBILEPAYMENT', 'MY_TWDSTEADYINCOME', 'MY_LARGEINCOMECURRENTMONTH', 'MY_TWDINCOMEINCREASE', 'MY_TWDINCOMEDECREASE', 'MY_FUNDINVESTINCREASE', 'MY_FUNDINVESTDECREASE', 'MY_HIGHDIVIDEND', 'MY_HIGHFREQTRADING'], x))), 0) AS BIGINT) AS unknown,
    CAST(coalesce(len(tags), 0) - coalesce(len(list_distinct(trimmed)) + CASE WHEN len(list_filter(trimmed, lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END, 0) AS BIGINT) AS repeated
FROM t
