-- Rejected applications per failing field and reason code.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1),
validated AS (
  SELECT application_id, list_filter([
      'pan:' || (CASE WHEN pan IS NULL THEN 'null' WHEN regexp_replace(pan, '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN length(regexp_replace(pan, '^\s+|\s+$', '', 'g')) > 10 THEN 'too_long' WHEN NOT regexp_full_match(regexp_replace(pan, '^\s+|\s+$', '', 'g'), '[A-Za-z]{5}[0-9]{4}[A-Za-z]') THEN 'format' END),
      'gender:' || (CASE WHEN gender IS NULL THEN 'null' WHEN gender NOT IN ('MALE', 'FEMALE') THEN 'choice' END),
      'marital_status:' || (CASE WHEN marital_status IS NULL THEN 'null' WHEN marital_status NOT IN ('MARRIED', 'UNMARRIED') THEN 'choice' END),
      'education_type:' || (CASE WHEN education_type IS NULL THEN 'null' WHEN education_type NOT IN ('GRADUATE', 'NONGRADUATE') THEN 'choice' END),
      'employment_type:' || (CASE WHEN employment_type IS NULL THEN 'null' WHEN employment_type NOT IN ('GOVERNMMENT', 'HOUSEWIFE', 'MILITARY', 'PRIVATE SECTOR', 'PUBLIC SECTOR', 'OTHERS', 'NO RESPONSE') THEN 'choice' END),
      'self_employed_flag:' || (CASE WHEN self_employed_flag IS NULL THEN 'null' END),
      'residential_area_type:' || (CASE WHEN residential_area_type IS NULL THEN 'null' WHEN residential_area_type NOT IN ('RURAL', 'URBAN', 'SEMIURBAN') THEN 'choice' END),
      'dependents:' || (CASE WHEN dependents IS NULL THEN 'null' WHEN dependents <> floor(dependents) THEN 'integer' END),
      'annual_income:' || (CASE WHEN annual_income IS NULL THEN 'null' WHEN annual_income <> floor(annual_income) THEN 'integer' END),
      'loan_amount_required:' || (CASE WHEN loan_amount_required IS NULL THEN 'null' WHEN loan_amount_required <> floor(loan_amount_required) THEN 'integer' END),
      'loan_tenure:' || (CASE WHEN loan_tenure IS NULL THEN 'null' WHEN loan_tenure <> floor(loan_tenure) THEN 'integer' END),
      'existing_loan_flag:' || (CASE WHEN existing_loan_flag IS NULL THEN 'null' END),
      'existing_loans_count:' || (CASE WHEN existing_loans_count IS NULL THEN 'null' WHEN existing_loans_count <> floor(existing_loans_count) THEN 'integer' END),
      'existing_home_loan_flag:' || (CASE WHEN existing_home_loan_flag IS NULL THEN 'null' END),
      'date_of_birth:' || (CASE WHEN date_of_birth IS NULL THEN 'null' WHEN regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN length(regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g')) > 20 THEN 'too_long' WHEN NOT coalesce((regexp_full_match(regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND TRY_CAST(split_part(regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g'), '-', 3) AS INTEGER) >= 1 AND try_strptime(split_part(regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g'), '-', 3) || '-' || lpad(split_part(regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g'), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_replace(date_of_birth, '^\s+|\s+$', '', 'g'), '-', 1), 2, '0'), '%Y-%m-%d') IS NOT NULL), false) THEN 'format' END),
      'grade:' || (CASE WHEN grade IS NULL THEN 'null' WHEN grade NOT IN ('A', 'B', 'C', 'D', 'E', 'F') THEN 'choice' END),
      'home_ownership:' || (CASE WHEN home_ownership IS NULL THEN 'null' WHEN home_ownership NOT IN ('OWN', 'MORTGAGE', 'RENT', 'OTHER') THEN 'choice' END),
      'loan_purpose:' || (CASE WHEN loan_purpose IS NULL THEN 'null' WHEN loan_purpose NOT IN ('CREDIT CARD', 'DEBT', 'PURCHASE', 'OTHER') THEN 'choice' END),
      'employment_length:' || (CASE WHEN employment_length IS NULL THEN 'null' WHEN employment_length <> floor(employment_length) THEN 'integer' END),
      'interest_rate:' || (CASE WHEN interest_rate IS NULL THEN 'null' WHEN interest_rate < 6.0 OR interest_rate > 21.5 THEN 'range' END),
      'existing_loans_amount:' || (CASE WHEN existing_loans_amount IS NULL THEN 'null' END),
      'monthly_loan_installment_amount:' || (CASE WHEN monthly_loan_installment_amount IS NULL THEN 'null' END),
      'months_since_last_delinquency:' || (CASE WHEN months_since_last_delinquency IS NULL THEN 'null' WHEN months_since_last_delinquency <> floor(months_since_last_delinquency) THEN 'integer' WHEN months_since_last_delinquency < 0.0 OR months_since_last_delinquency > 60.0 THEN 'range' END),
      'address:' || (CASE WHEN address IS NULL THEN 'null' WHEN regexp_replace(address, '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN length(regexp_replace(address, '^\s+|\s+$', '', 'g')) > 255 THEN 'too_long' END),
      'city:' || (CASE WHEN city IS NULL THEN 'null' WHEN regexp_replace(city, '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN length(regexp_replace(city, '^\s+|\s+$', '', 'g')) > 100 THEN 'too_long' END),
      'state:' || (CASE WHEN state IS NULL THEN 'null' WHEN regexp_replace(state, '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN length(regexp_replace(state, '^\s+|\s+$', '', 'g')) > 100 THEN 'too_long' END),
      'pincode:' || (CASE WHEN pincode IS NULL THEN 'null' WHEN regexp_replace(pincode, '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN length(regexp_replace(pincode, '^\s+|\s+$', '', 'g')) > 100 THEN 'too_long' END),
      'mobile:' || (CASE WHEN mobile IS NULL THEN 'null' WHEN regexp_replace(mobile, '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN length(regexp_replace(mobile, '^\s+|\s+$', '', 'g')) > 10 THEN 'too_long' END)
    ], lambda x: x IS NOT NULL) AS errors
  FROM apps),
reasons AS (SELECT application_id, unnest(errors) AS reason FROM validated)
SELECT split_part(reason, ':', 1) AS field, substr(reason, length(split_part(reason, ':', 1)) + 2) AS code,
  count(DISTINCT application_id) AS applications
FROM reasons GROUP BY 1, 2
