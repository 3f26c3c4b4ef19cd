-- Home-loan doubles scaled by the training minimum and maximum.
WITH r AS (SELECT min(CNT_CHILDREN) AS "min_CNT_CHILDREN", max(CNT_CHILDREN) AS "max_CNT_CHILDREN", min(AMT_INCOME_TOTAL) AS "min_AMT_INCOME_TOTAL", max(AMT_INCOME_TOTAL) AS "max_AMT_INCOME_TOTAL", min(AMT_CREDIT) AS "min_AMT_CREDIT", max(AMT_CREDIT) AS "max_AMT_CREDIT", min(AMT_ANNUITY) AS "min_AMT_ANNUITY", max(AMT_ANNUITY) AS "max_AMT_ANNUITY", min(AMT_GOODS_PRICE) AS "min_AMT_GOODS_PRICE", max(AMT_GOODS_PRICE) AS "max_AMT_GOODS_PRICE", min(DAYS_BIRTH) AS "min_DAYS_BIRTH", max(DAYS_BIRTH) AS "max_DAYS_BIRTH", min(DAYS_EMPLOYED) AS "min_DAYS_EMPLOYED", max(DAYS_EMPLOYED) AS "max_DAYS_EMPLOYED", min(DAYS_LAST_PHONE_CHANGE) AS "min_DAYS_LAST_PHONE_CHANGE", max(DAYS_LAST_PHONE_CHANGE) AS "max_DAYS_LAST_PHONE_CHANGE", min(REGION_RATING_CLIENT) AS "min_REGION_RATING_CLIENT", max(REGION_RATING_CLIENT) AS "max_REGION_RATING_CLIENT", min(REGION_RATING_CLIENT_W_CITY) AS "min_REGION_RATING_CLIENT_W_CITY", max(REGION_RATING_CLIENT_W_CITY) AS "max_REGION_RATING_CLIENT_W_CITY", min(OWN_CAR_AGE) AS "min_OWN_CAR_AGE", max(OWN_CAR_AGE) AS "max_OWN_CAR_AGE", min(EXT_SOURCE_1) AS "min_EXT_SOURCE_1", max(EXT_SOURCE_1) AS "max_EXT_SOURCE_1", min(EXT_SOURCE_2) AS "min_EXT_SOURCE_2", max(EXT_SOURCE_2) AS "max_EXT_SOURCE_2", min(EXT_SOURCE_3) AS "min_EXT_SOURCE_3", max(EXT_SOURCE_3) AS "max_EXT_SOURCE_3", min(COMMONAREA_AVG) AS "min_COMMONAREA_AVG", max(COMMONAREA_AVG) AS "max_COMMONAREA_AVG" FROM home_loans),
t AS (SELECT *, 'train' AS source FROM home_loans UNION ALL BY NAME SELECT *, 'test' AS source FROM home_loans_test)
SELECT t.SK_ID_CURR, t.source,
  CASE WHEN r."max_CNT_CHILDREN" = r."min_CNT_CHILDREN" THEN CASE WHEN t.CNT_CHILDREN IS NULL THEN NULL ELSE 0.0 END ELSE (t.CNT_CHILDREN - r."min_CNT_CHILDREN") / (r."max_CNT_CHILDREN" - r."min_CNT_CHILDREN") END AS CNT_CHILDREN,
  CASE WHEN r."max_AMT_INCOME_TOTAL" = r."min_AMT_INCOME_TOTAL" THEN CASE WHEN t.AMT_INCOME_TOTAL IS NULL THEN NULL ELSE 0.0 END ELSE (t.AMT_INCOME_TOTAL - r."min_AMT_INCOME_TOTAL") / (r."max_AMT_INCOME_TOTAL" - r."min_AMT_INCOME_TOTAL") END AS AMT_INCOME_TOTAL,
  CASE WHEN r."max_AMT_CREDIT" = r."min_AMT_CREDIT" THEN CASE WHEN t.AMT_CREDIT IS NULL THEN NULL ELSE 0.0 END ELSE (t.AMT_CREDIT - r."min_AMT_CREDIT") / (r."max_AMT_CREDIT" - r."min_AMT_CREDIT") END AS AMT_CREDIT,
  CASE WHEN r."max_AMT_ANNUITY" = r."min_AMT_ANNUITY" THEN CASE WHEN t.AMT_ANNUITY IS NULL THEN NULL ELSE 0.0 END ELSE (t.AMT_ANNUITY - r."min_AMT_ANNUITY") / (r."max_AMT_ANNUITY" - r."min_AMT_ANNUITY") END AS AMT_ANNUITY,
  CASE WHEN r."max_AMT_GOODS_PRICE" = r."min_AMT_GOODS_PRICE" THEN CASE WHEN t.AMT_GOODS_PRICE IS NULL THEN NULL ELSE 0.0 END ELSE (t.AMT_GOODS_PRICE - r."min_AMT_GOODS_PRICE") / (r."max_AMT_GOODS_PRICE" - r."min_AMT_GOODS_PRICE") END AS AMT_GOODS_PRICE,
  CASE WHEN r."max_DAYS_BIRTH" = r."min_DAYS_BIRTH" THEN CASE WHEN t.DAYS_BIRTH IS NULL THEN NULL ELSE 0.0 END ELSE (t.DAYS_BIRTH - r."min_DAYS_BIRTH") / (r."max_DAYS_BIRTH" - r."min_DAYS_BIRTH") END AS DAYS_BIRTH,
  CASE WHEN r."max_DAYS_EMPLOYED" = r."min_DAYS_EMPLOYED" THEN CASE WHEN t.DAYS_EMPLOYED IS NULL THEN NULL ELSE 0.0 END ELSE (t.DAYS_EMPLOYED - r."min_DAYS_EMPLOYED") / (r."max_DAYS_EMPLOYED" - r."min_DAYS_EMPLOYED") END AS DAYS_EMPLOYED,
  CASE WHEN r."max_DAYS_LAST_PHONE_CHANGE" = r."min_DAYS_LAST_PHONE_CHANGE" THEN CASE WHEN t.DAYS_LAST_PHONE_CHANGE IS NULL THEN NULL ELSE 0.0 END ELSE (t.DAYS_LAST_PHONE_CHANGE - r."min_DAYS_LAST_PHONE_CHANGE") / (r."max_DAYS_LAST_PHONE_CHANGE" - r."min_DAYS_LAST_PHONE_CHANGE") END AS DAYS_LAST_PHONE_CHANGE,
  CASE WHEN r."max_REGION_RATING_CLIENT" = r."min_REGION_RATING_CLIENT" THEN CASE WHEN t.REGION_RATING_CLIENT IS NULL THEN NULL ELSE 0.0 END ELSE (t.REGION_RATING_CLIENT - r."min_REGION_RATING_CLIENT") / (r."max_REGION_RATING_CLIENT" - r."min_REGION_RATING_CLIENT") END AS REGION_RATING_CLIENT,
  CASE WHEN r."max_REGION_RATING_CLIENT_W_CITY" = r."min_REGION_RATING_CLIENT_W_CITY" THEN CASE WHEN t.REGION_RATING_CLIENT_W_CITY IS NULL THEN NULL ELSE 0.0 END ELSE (t.REGION_RATING_CLIENT_W_CITY - r."min_REGION_RATING_CLIENT_W_CITY") / (r."max_REGION_RATING_CLIENT_W_CITY" - r."min_REGION_RATING_CLIENT_W_CITY") END AS REGION_RATING_CLIENT_W_CITY,
  CASE WHEN r."max_OWN_CAR_AGE" = r."min_OWN_CAR_AGE" THEN CASE WHEN t.OWN_CAR_AGE IS NULL THEN NULL ELSE 0.0 END ELSE (t.OWN_CAR_AGE - r."min_OWN_CAR_AGE") / (r."max_OWN_CAR_AGE" - r."min_OWN_CAR_AGE") END AS OWN_CAR_AGE,
  CASE WHEN r."max_EXT_SOURCE_1" = r."min_EXT_SOURCE_1" THEN CASE WHEN t.EXT_SOURCE_1 IS NULL THEN NULL ELSE 0.0 END ELSE (t.EXT_SOURCE_1 - r."min_EXT_SOURCE_1") / (r."max_EXT_SOURCE_1" - r."min_EXT_SOURCE_1") END AS EXT_SOURCE_1,
  CASE WHEN r."max_EXT_SOURCE_2" = r."min_EXT_SOURCE_2" THEN CASE WHEN t.EXT_SOURCE_2 IS NULL THEN NULL ELSE 0.0 END ELSE (t.EXT_SOURCE_2 - r."min_EXT_SOURCE_2") / (r."max_EXT_SOURCE_2" - r."min_EXT_SOURCE_2") END AS EXT_SOURCE_2,
  CASE WHEN r."max_EXT_SOURCE_3" = r."min_EXT_SOURCE_3" THEN CASE WHEN t.EXT_SOURCE_3 IS NULL THEN NULL ELSE 0.0 END ELSE (t.EXT_SOURCE_3 - r."min_EXT_SOURCE_3") / (r."max_EXT_SOURCE_3" - r."min_EXT_SOURCE_3") END AS EXT_SOURCE_3,
  CASE WHEN r."max_COMMONAREA_AVG" = r."min_COMMONAREA_AVG" THEN CASE WHEN t.COMMONAREA_AVG IS NULL THEN NULL ELSE 0.0 END ELSE (t.COMMONAREA_AVG - r."min_COMMONAREA_AVG") / (r."max_COMMONAREA_AVG" - r."min_COMMONAREA_AVG") END AS COMMONAREA_AVG
FROM t, r
