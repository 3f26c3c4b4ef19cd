-- Minimum-qualification stage for applications that give a mobile number.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1)
SELECT application_id,
  false AS vintage_customer_check_flag, false AS customer_demographics_check_flag,
  false AS min_transacting_trade_lines_flag, false AS customer_employment_check_flag,
  false AS customer_mobile_check_flag,
  coalesce(regexp_full_match(pan, '[A-Z]{5}[0-9]{4}[A-Z]'), false)
    AND coalesce(regexp_full_match(mobile, '(0/91)?[6-9][0-9]{9}'), false) AS overall_min_qualification_check_success
FROM apps WHERE mobile IS NOT NULL AND mobile <> ''
