-- Rule rows, usable rows and known names of the threshold table (DuckDB dialect).
SELECT tag_name, count(*) AS rule_rows,
    CAST(sum(CASE WHEN enabled AND threshold IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS usable_rows,
    coalesce(tag_name IN ('MY_NEWPARENT', 'MY_ELDERLY', 'MY_LANDLORD', 'MY_SOCIALITE', 'MY_ENTREPRENEUR', 'MY_HWHITECOLLAR', 'MY_WUSHIH', 'MY_PUBLICSERVANT', 'MY_FINANCEELITE', 'MY_TECHELITE', 'MY_VIPHEIR', 'MY_VIPRELATIVE', 'MY_LOWSPENDING', 'I_DONTMKT', 'I_MKTBLACKLIST', 'I_NOINSTALLMENT', 'I_SALARYACCT', 'I_CCPREAPPROVE', 'I_FA', 'P_CASHADVANCE', 'P_INSTALLMENT', 'P_REVOLVINGCREDIT', 'P_CUBECARD', 'P_CUBECARD_NA', 'P_WORLDCARD', 'P_WORLDCARD_NA', 'P_STOCKTRX', 'P_POTENTIALBORROWER', 'P_LINELINKED', 'CALL_CCTRXLIST', 'CALL_CCLOST', 'CALL_CCTRXDISPUTE', 'CALL_CCBILL', 'CALL_CCLIMIT', 'CALL_CCLIMITRAISE', 'CALL_NOLEVEL4RECORD', 'I_YOUTH', 'I_VIP', 'P_XYZCouponLTD', 'MY_ECSHOPPER', 'MY_GAMING', 'MY_3C', 'MY_FOODIE', 'MY_CVS', 'MY_HYPERMARKET', 'MY_SHOPPINGMALL', 'MY_BUDGETITEM', 'MY_TRAVELER', 'MY_PRICESENSITIVE', 'MY_MILEAGE', 'MY_HIGHSPENDING', 'MY_POTENTIAL_FUND', 'MY_POTENTIAL_WHOLELIFEINSURANCE', 'MY_POTENTIAL_INVESTINSURANCE', 'MY_POTENTIAL_GENERALINSURANCE', 'MY_POTENTIAL_IFX', 'MY_POTENTIAL_IFXFD', 'MY_POTENTIAL_INSTALLMENT', 'MY_POTENTIAL_MOBILEPAYMENT', 'MY_TWDSTEADYINCOME', 'MY_LARGEINCOMECURRENTMONTH', 'MY_TWDINCOMEINCREASE', 'MY_TWDINCOMEDECREASE', 'MY_FUNDINVESTINCREASE', 'MY_FUNDINVESTDECREASE', 'MY_HIGHDIVIDEND', 'MY_HIGHFREQTRADING'), false) AS known
FROM tag_rules GROUP BY tag_name
