-- Sentinel day counts as nulls, on both home-loan tables.
SELECT SK_ID_CURR, 'train' AS source, nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
  nullif(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE FROM home_loans
UNION ALL
SELECT SK_ID_CURR, 'test', nullif(DAYS_EMPLOYED, 365243), nullif(DAYS_LAST_PHONE_CHANGE, 0) FROM home_loans_test
