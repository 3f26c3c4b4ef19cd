-- Role of each home-loan column from its distinct values (null counts as one value).
SELECT column_name, distinct_values,
  CASE WHEN distinct_values < 0.2 * n THEN 'categorical' WHEN numeric THEN 'numerical' ELSE 'object' END AS role
FROM (SELECT 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR) + CASE WHEN count(*) > count(SK_ID_CURR) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'TARGET' AS column_name, count(DISTINCT TARGET) + CASE WHEN count(*) > count(TARGET) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, count(DISTINCT NAME_CONTRACT_TYPE) + CASE WHEN count(*) > count(NAME_CONTRACT_TYPE) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, false AS numeric FROM home_loans
UNION ALL
SELECT 'CODE_GENDER' AS column_name, count(DISTINCT CODE_GENDER) + CASE WHEN count(*) > count(CODE_GENDER) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, false AS numeric FROM home_loans
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, count(DISTINCT FLAG_OWN_CAR) + CASE WHEN count(*) > count(FLAG_OWN_CAR) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, false AS numeric FROM home_loans
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, count(DISTINCT FLAG_OWN_REALTY) + CASE WHEN count(*) > count(FLAG_OWN_REALTY) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, false AS numeric FROM home_loans
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, count(DISTINCT CNT_CHILDREN) + CASE WHEN count(*) > count(CNT_CHILDREN) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, count(DISTINCT AMT_INCOME_TOTAL) + CASE WHEN count(*) > count(AMT_INCOME_TOTAL) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, count(DISTINCT AMT_CREDIT) + CASE WHEN count(*) > count(AMT_CREDIT) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, count(DISTINCT AMT_ANNUITY) + CASE WHEN count(*) > count(AMT_ANNUITY) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, count(DISTINCT AMT_GOODS_PRICE) + CASE WHEN count(*) > count(AMT_GOODS_PRICE) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, count(DISTINCT NAME_INCOME_TYPE) + CASE WHEN count(*) > count(NAME_INCOME_TYPE) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, false AS numeric FROM home_loans
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, count(DISTINCT NAME_EDUCATION_TYPE) + CASE WHEN count(*) > count(NAME_EDUCATION_TYPE) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, false AS numeric FROM home_loans
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, count(DISTINCT OCCUPATION_TYPE) + CASE WHEN count(*) > count(OCCUPATION_TYPE) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, false AS numeric FROM home_loans
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, count(DISTINCT DAYS_BIRTH) + CASE WHEN count(*) > count(DAYS_BIRTH) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, count(DISTINCT DAYS_EMPLOYED) + CASE WHEN count(*) > count(DAYS_EMPLOYED) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(DISTINCT DAYS_LAST_PHONE_CHANGE) + CASE WHEN count(*) > count(DAYS_LAST_PHONE_CHANGE) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, count(DISTINCT REGION_RATING_CLIENT) + CASE WHEN count(*) > count(REGION_RATING_CLIENT) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'REGION_RATING_CLIENT_W_CITY' AS column_name, count(DISTINCT REGION_RATING_CLIENT_W_CITY) + CASE WHEN count(*) > count(REGION_RATING_CLIENT_W_CITY) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, count(DISTINCT OWN_CAR_AGE) + CASE WHEN count(*) > count(OWN_CAR_AGE) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, count(DISTINCT EXT_SOURCE_1) + CASE WHEN count(*) > count(EXT_SOURCE_1) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, count(DISTINCT EXT_SOURCE_2) + CASE WHEN count(*) > count(EXT_SOURCE_2) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, count(DISTINCT EXT_SOURCE_3) + CASE WHEN count(*) > count(EXT_SOURCE_3) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans
UNION ALL
SELECT 'COMMONAREA_AVG' AS column_name, count(DISTINCT COMMONAREA_AVG) + CASE WHEN count(*) > count(COMMONAREA_AVG) THEN 1 ELSE 0 END AS distinct_values, count(*) AS n, true AS numeric FROM home_loans)
