-- Null share of each home-loan column over the training table; dropped above 40 percent.
SELECT column_name, null_percent, null_percent > 40 AS dropped FROM (
  SELECT column_name, pos, 100.0 * null_count / n AS null_percent FROM (SELECT 'SK_ID_CURR' AS column_name, 0 AS pos, count(*) - count(SK_ID_CURR) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'TARGET' AS column_name, 1 AS pos, count(*) - count(TARGET) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 2 AS pos, count(*) - count(NAME_CONTRACT_TYPE) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'CODE_GENDER' AS column_name, 3 AS pos, count(*) - count(CODE_GENDER) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 4 AS pos, count(*) - count(FLAG_OWN_CAR) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 5 AS pos, count(*) - count(FLAG_OWN_REALTY) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, 6 AS pos, count(*) - count(CNT_CHILDREN) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, 7 AS pos, count(*) - count(AMT_INCOME_TOTAL) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, 8 AS pos, count(*) - count(AMT_CREDIT) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, 9 AS pos, count(*) - count(AMT_ANNUITY) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, 10 AS pos, count(*) - count(AMT_GOODS_PRICE) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 11 AS pos, count(*) - count(NAME_INCOME_TYPE) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 12 AS pos, count(*) - count(NAME_EDUCATION_TYPE) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 13 AS pos, count(*) - count(OCCUPATION_TYPE) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, 14 AS pos, count(*) - count(DAYS_BIRTH) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, 15 AS pos, count(*) - count(DAYS_EMPLOYED) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 16 AS pos, count(*) - count(DAYS_LAST_PHONE_CHANGE) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, 17 AS pos, count(*) - count(REGION_RATING_CLIENT) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'REGION_RATING_CLIENT_W_CITY' AS column_name, 18 AS pos, count(*) - count(REGION_RATING_CLIENT_W_CITY) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, 19 AS pos, count(*) - count(OWN_CAR_AGE) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, 20 AS pos, count(*) - count(EXT_SOURCE_1) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, 21 AS pos, count(*) - count(EXT_SOURCE_2) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, 22 AS pos, count(*) - count(EXT_SOURCE_3) AS null_count, count(*) AS n FROM home_loans
UNION ALL
SELECT 'COMMONAREA_AVG' AS column_name, 23 AS pos, count(*) - count(COMMONAREA_AVG) AS null_count, count(*) AS n FROM home_loans))
