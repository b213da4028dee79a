-- Raw spellings of the 34 flag columns and how each parses (DuckDB dialect).
WITH src AS (
    SELECT "MY_NEWPARENT", "MY_ELDERLY", "MY_LANDLORD", "MY_SOCIALITE", "MY_ENTREPRENEUR", "MY_HWHITECOLLAR", "MY_WUSHIH", "MY_PUBLICSERVANT", "MY_FINANCEELITE", "MY_TECHELITE", "MY_VIPHEIR", "MY_VIPRELATIVE", "MY_LOWSPENDING", "I_DONTMKT", "I_MKTBLACKLIST", "I_NOINSTALLMENT", "I_SALARYACCT", "I_CCPREAPPROVE", "I_FA", "P_CASHADVANCE", "P_INSTALLMENT", "P_REVOLVINGCREDIT", "P_CUBECARD", "P_WORLDCARD", "P_STOCKTRX", "P_POTENTIALBORROWER", "P_LINELINKED", "CALL_CCTRXLIST", "CALL_CCLOST", "CALL_CCTRXDISPUTE", "CALL_CCBILL", "CALL_CCLIMIT", "CALL_CCLIMITRAISE", "CALL_NOLEVEL4RECORD" FROM customer_feed
),
long AS (
    SELECT * FROM src UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ("MY_NEWPARENT", "MY_ELDERLY", "MY_LANDLORD", "MY_SOCIALITE", "MY_ENTREPRENEUR", "MY_HWHITECOLLAR", "MY_WUSHIH", "MY_PUBLICSERVANT", "MY_FINANCEELITE", "MY_TECHELITE", "MY_VIPHEIR", "MY_VIPRELATIVE", "MY_LOWSPENDING", "I_DONTMKT", "I_MKTBLACKLIST", "I_NOINSTALLMENT", "I_SALARYACCT", "I_CCPREAPPROVE", "I_FA", "P_CASHADVANCE", "P_INSTALLMENT", "P_REVOLVINGCREDIT", "P_CUBECARD", "P_WORLDCARD", "P_STOCKTRX", "P_POTENTIALBORROWER", "P_LINELINKED", "CALL_CCTRXLIST", "CALL_CCLOST", "CALL_CCTRXDISPUTE", "CALL_CCBILL", "CALL_CCLIMIT", "CALL_CCLIMITRAISE", "CALL_NOLEVEL4RECORD"))
)
SELECT column_name, raw_value, count(*) AS rows,
    CASE WHEN lower(raw_value) = 'true' THEN true WHEN lower(raw_value) = 'false' THEN false END AS parsed
FROM long GROUP BY column_name, raw_value
