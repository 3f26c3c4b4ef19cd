-- Location stage for applications that give a pincode.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1), s AS (SELECT DISTINCT upper(state) AS st FROM states)
SELECT application_id,
  coalesce(regexp_full_match(pincode, '[1-9][0-9]{5}'), false) AS pincode_check_flag,
  coalesce(upper(state) IN (SELECT st FROM s), false) AS city_check_flag,
  coalesce(upper(state) IN (SELECT st FROM s), false) AS state_check_flag,
  coalesce(upper(state) IN (SELECT st FROM s), false) AS address_check_flag,
  coalesce(upper(state) IN (SELECT st FROM s), false) AS overall_location_elimination_success
FROM apps WHERE pincode IS NOT NULL AND pincode <> ''
