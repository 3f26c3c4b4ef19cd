-- Every measure of every valid application, each falling back on its own, with the list of fallbacks.
WITH raw AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1),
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
  FROM raw),
apps AS (SELECT raw.* FROM raw JOIN validated USING (application_id) WHERE len(validated.errors) = 0),
sw AS (
  SELECT coalesce(max(weight) FILTER (WHERE feature = '(intercept)'), 0) AS w0,
    coalesce(max(weight) FILTER (WHERE feature = 'Dependents'), 0) AS "w_Dependents",
    coalesce(max(weight) FILTER (WHERE feature = 'ApplicantIncome'), 0) AS "w_ApplicantIncome",
    coalesce(max(weight) FILTER (WHERE feature = 'CoapplicantIncome'), 0) AS "w_CoapplicantIncome",
    coalesce(max(weight) FILTER (WHERE feature = 'LoanAmount'), 0) AS "w_LoanAmount",
    coalesce(max(weight) FILTER (WHERE feature = 'Loan_Amount_Term'), 0) AS "w_Loan_Amount_Term",
    coalesce(max(weight) FILTER (WHERE feature = 'Credit_History'), 0) AS "w_Credit_History",
    coalesce(max(weight) FILTER (WHERE feature = 'Gender_Male'), 0) AS "w_Gender_Male",
    coalesce(max(weight) FILTER (WHERE feature = 'Married_Yes'), 0) AS "w_Married_Yes",
    coalesce(max(weight) FILTER (WHERE feature = 'Education_Not Graduate'), 0) AS "w_Education_Not Graduate",
    coalesce(max(weight) FILTER (WHERE feature = 'Self_Employed_Yes'), 0) AS "w_Self_Employed_Yes",
    coalesce(max(weight) FILTER (WHERE feature = 'Property_Area_Semiurban'), 0) AS "w_Property_Area_Semiurban",
    coalesce(max(weight) FILTER (WHERE feature = 'Property_Area_Urban'), 0) AS "w_Property_Area_Urban"
  FROM model_coefficients WHERE model = 'customer_segment'),
seg AS (
  SELECT application_id,
    (dependents IS NULL OR annual_income IS NULL OR loan_amount_required IS NULL OR loan_tenure IS NULL) AS fell_back,
    w0 + "w_Dependents" * (dependents) + "w_ApplicantIncome" * ((round_even(CAST(annual_income / 12 AS DOUBLE) * 100, 0) / 100)) + "w_CoapplicantIncome" * (0.0) + "w_LoanAmount" * ((round_even(CAST(loan_amount_required / 1000 AS DOUBLE) * 100, 0) / 100)) + "w_Loan_Amount_Term" * (loan_tenure) + "w_Credit_History" * (CASE WHEN existing_loan_flag THEN 1.0 ELSE 0.0 END) + "w_Gender_Male" * (CASE WHEN gender = 'MALE' THEN 1.0 ELSE 0.0 END) + "w_Married_Yes" * (CASE WHEN marital_status = 'MARRIED' THEN 1.0 ELSE 0.0 END) + "w_Education_Not Graduate" * (CASE WHEN education_type = 'GRADUATE' THEN 1.0 ELSE 0.0 END) + "w_Self_Employed_Yes" * (CASE WHEN self_employed_flag THEN 1.0 ELSE 0.0 END) + "w_Property_Area_Semiurban" * (CASE WHEN residential_area_type = 'SEMIURBAN' THEN 1.0 ELSE 0.0 END) + "w_Property_Area_Urban" * (CASE WHEN residential_area_type = 'URBAN' THEN 1.0 ELSE 0.0 END) AS z
  FROM apps, sw),
p1w AS (
  SELECT coalesce(max(weight) FILTER (WHERE feature = '(intercept)'), 0) AS w0,
    coalesce(max(weight) FILTER (WHERE feature = 'RevolvingUtilizationOfUnsecuredLines'), 0) AS "w_RevolvingUtilizationOfUnsecuredLines",
    coalesce(max(weight) FILTER (WHERE feature = 'age'), 0) AS "w_age",
    coalesce(max(weight) FILTER (WHERE feature = 'NumberOfTime30_59DaysPastDueNotWorse'), 0) AS "w_NumberOfTime30_59DaysPastDueNotWorse",
    coalesce(max(weight) FILTER (WHERE feature = 'DebtRatio'), 0) AS "w_DebtRatio",
    coalesce(max(weight) FILTER (WHERE feature = 'MonthlyIncome'), 0) AS "w_MonthlyIncome",
    coalesce(max(weight) FILTER (WHERE feature = 'NumberOfOpenCreditLinesAndLoans'), 0) AS "w_NumberOfOpenCreditLinesAndLoans",
    coalesce(max(weight) FILTER (WHERE feature = 'NumberOfTimes90DaysLate'), 0) AS "w_NumberOfTimes90DaysLate",
    coalesce(max(weight) FILTER (WHERE feature = 'NumberRealEstateLoansOrLines'), 0) AS "w_NumberRealEstateLoansOrLines",
    coalesce(max(weight) FILTER (WHERE feature = 'NumberOfTime60_89DaysPastDueNotWorse'), 0) AS "w_NumberOfTime60_89DaysPastDueNotWorse",
    coalesce(max(weight) FILTER (WHERE feature = 'NumberOfDependents'), 0) AS "w_NumberOfDependents"
  FROM model_coefficients WHERE model = 'pd_v1'),
feats AS (SELECT application_id, annual_income, existing_loans_count, dependents,
  0.0 AS "RevolvingUtilizationOfUnsecuredLines",
  CAST((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND TRY_CAST(split_part(date_of_birth, '-', 3) AS INTEGER) >= 1 THEN CAST(trunc(date_diff('day', CAST(try_strptime(split_part(date_of_birth, '-', 3) || '-' || lpad(split_part(date_of_birth, '-', 2), 2, '0') || '-' || lpad(split_part(date_of_birth, '-', 1), 2, '0'), '%Y-%m-%d') AS DATE), DATE '2026-07-01') / 365.0) AS INTEGER) END) AS DOUBLE) AS "age",
  0.0 AS "NumberOfTime30_59DaysPastDueNotWorse",
  0.0 AS "DebtRatio",
  annual_income / 12 AS "MonthlyIncome",
  existing_loans_count AS "NumberOfOpenCreditLinesAndLoans",
  0.0 AS "NumberOfTimes90DaysLate",
  CASE WHEN existing_home_loan_flag THEN 1.0 ELSE 0.0 END AS "NumberRealEstateLoansOrLines",
  0.0 AS "NumberOfTime60_89DaysPastDueNotWorse",
  dependents AS "NumberOfDependents" FROM apps),
pd1 AS (
  SELECT application_id,
    (f."age" IS NULL OR annual_income IS NULL OR existing_loans_count IS NULL OR dependents IS NULL) AS fell_back,
    (round_even(CAST(1 / (1 + exp(w0 + "w_RevolvingUtilizationOfUnsecuredLines" * f."RevolvingUtilizationOfUnsecuredLines" + "w_age" * f."age" + "w_NumberOfTime30_59DaysPastDueNotWorse" * f."NumberOfTime30_59DaysPastDueNotWorse" + "w_DebtRatio" * f."DebtRatio" + "w_MonthlyIncome" * f."MonthlyIncome" + "w_NumberOfOpenCreditLinesAndLoans" * f."NumberOfOpenCreditLinesAndLoans" + "w_NumberOfTimes90DaysLate" * f."NumberOfTimes90DaysLate" + "w_NumberRealEstateLoansOrLines" * f."NumberRealEstateLoansOrLines" + "w_NumberOfTime60_89DaysPastDueNotWorse" * f."NumberOfTime60_89DaysPastDueNotWorse" + "w_NumberOfDependents" * f."NumberOfDependents")) AS DOUBLE) * 100, 0) / 100) AS score
  FROM feats f, p1w),
binned AS (
  SELECT application_id, fb AS fell_back,
    CASE WHEN fb THEN CAST([] AS VARCHAR[]) ELSE list_filter([
      CASE WHEN grade = 'A' THEN 'grade:A' END,
      CASE WHEN grade = 'B' THEN 'grade:B' END,
      CASE WHEN grade = 'C' THEN 'grade:C' END,
      CASE WHEN grade = 'D' THEN 'grade:D' END,
      CASE WHEN grade = 'E' THEN 'grade:E' END,
      CASE WHEN grade = 'F' THEN 'grade:F' END,
      CASE WHEN home_ownership = 'OWN' THEN 'home_ownership:OWN' END,
      CASE WHEN home_ownership = 'MORTGAGE' THEN 'home_ownership:MORTGAGE' END,
      CASE WHEN loan_purpose = 'CREDIT CARD' THEN 'purpose:credit_card' END,
      CASE WHEN loan_purpose = 'DEBT' THEN 'purpose:debt_consolidation' END,
      CASE WHEN loan_purpose = 'OTHER' THEN 'purpose:oth__med__vacation' END,
      CASE WHEN loan_purpose = 'PURCHASE' THEN 'purpose:major_purch__car__home_impr' END,
      CASE WHEN loan_tenure > 100 THEN 'term:36' END,
      CASE WHEN employment_length BETWEEN 1 AND 1 THEN 'emp_length:1' END,
      CASE WHEN employment_length BETWEEN 2 AND 4 THEN 'emp_length:2-4' END,
      CASE WHEN employment_length BETWEEN 5 AND 6 THEN 'emp_length:5-6' END,
      CASE WHEN employment_length BETWEEN 7 AND 9 THEN 'emp_length:7-9' END,
      CASE WHEN employment_length BETWEEN 10 AND 10 THEN 'emp_length:10' END,
      CASE WHEN interest_rate <= 9.5 THEN 'int_rate:<9.548' END,
      CASE WHEN interest_rate BETWEEN 9.5 AND 12.0 THEN 'int_rate:9.548-12.025' END,
      CASE WHEN interest_rate BETWEEN 12.1 AND 15.8 THEN 'int_rate:12.025-15.74' END,
      CASE WHEN interest_rate BETWEEN 15.9 AND 21.5 THEN 'int_rate:15.74-20.281' END,
      CASE WHEN annual_income / 76.0 BETWEEN 20000 AND 30000 THEN 'annual_inc:20K-30K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 30001 AND 40000 THEN 'annual_inc:30K-40K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 40001 AND 50000 THEN 'annual_inc:40K-50K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 50001 AND 60000 THEN 'annual_inc:50K-60K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 60001 AND 70000 THEN 'annual_inc:60K-70K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 70001 AND 80000 THEN 'annual_inc:70K-80K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 80001 AND 90000 THEN 'annual_inc:80K-90K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 90001 AND 100000 THEN 'annual_inc:90K-100K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 100001 AND 120000 THEN 'annual_inc:100K-120K' END,
      CASE WHEN annual_income / 76.0 BETWEEN 120001 AND 140000 THEN 'annual_inc:120K-140K' END,
      CASE WHEN annual_income / 76.0 >= 140001 THEN 'annual_inc:>140K' END,
      CASE WHEN months_since_last_delinquency BETWEEN 4 AND 30 THEN 'mths_since_last_delinq:4-30' END,
      CASE WHEN months_since_last_delinquency BETWEEN 31 AND 56 THEN 'mths_since_last_delinq:31-56' END,
      CASE WHEN months_since_last_delinquency <= 57 THEN 'mths_since_last_delinq:>=57' END
    ], lambda x: x IS NOT NULL) END AS bins
  FROM (SELECT *, (loan_tenure IS NULL OR employment_length IS NULL OR interest_rate IS NULL
                   OR annual_income IS NULL OR months_since_last_delinquency IS NULL) AS fb FROM apps)),
pd2_w AS (SELECT feature, any_value(weight) AS weight FROM model_coefficients WHERE model = 'pd_v2' GROUP BY feature),
pd2 AS (
  SELECT b.application_id, b.fell_back,
    CASE WHEN b.fell_back THEN 0.0 ELSE
      (round_even(CAST(1 / (1 + exp(-(coalesce((SELECT weight FROM pd2_w WHERE feature = '(intercept)'), 0) + coalesce(sum(w.weight), 0)))) AS DOUBLE) * 100, 0) / 100)
    END AS score
  FROM binned b
  LEFT JOIN (SELECT application_id, unnest(bins) AS n FROM binned) e ON e.application_id = b.application_id
  LEFT JOIN pd2_w w ON w.feature = e.n
  GROUP BY b.application_id, b.fell_back),
ead_w AS (SELECT feature, any_value(weight) AS weight FROM model_coefficients WHERE model = 'ead' GROUP BY feature),
ead AS (
  SELECT b.application_id, b.fell_back,
    CASE WHEN b.fell_back THEN 0.0 ELSE
      (round_even(CAST(1 / (1 + exp(-(coalesce((SELECT weight FROM ead_w WHERE feature = '(intercept)'), 0) + coalesce(sum(w.weight), 0)))) AS DOUBLE) * 100, 0) / 100)
    END AS score
  FROM binned b
  LEFT JOIN (SELECT application_id, unnest(bins) AS n FROM binned) e ON e.application_id = b.application_id
  LEFT JOIN ead_w w ON w.feature = e.n
  GROUP BY b.application_id, b.fell_back),
pts AS (SELECT feature_name, sum(score_final) AS p FROM scorecard GROUP BY feature_name),
credit AS (
  SELECT b.application_id, b.fell_back,
         CASE WHEN b.fell_back THEN 0.0 ELSE coalesce(sum(pts.p), 0.0) END AS credit_score
  FROM binned b
  LEFT JOIN (SELECT application_id, unnest(bins) AS n FROM binned) e ON e.application_id = b.application_id
  LEFT JOIN pts ON pts.feature_name = e.n
  GROUP BY b.application_id, b.fell_back),
lgd AS (
  SELECT application_id,
         (loan_tenure IS NULL OR interest_rate IS NULL OR employment_length IS NULL
          OR monthly_loan_installment_amount IS NULL OR existing_loans_amount IS NULL) AS missing,
         monthly_loan_installment_amount * loan_tenure AS expected,
         existing_loans_amount / nullif(monthly_loan_installment_amount * loan_tenure, 0) * 100 AS rate
  FROM apps),
lgd_out AS (
  SELECT application_id,
         CASE WHEN missing THEN 0.0 WHEN expected = 0 THEN NULL WHEN rate = 0 THEN 0.0 ELSE (round_even(CAST(rate AS DOUBLE) * 100, 0) / 100) END
           AS loss_given_default_recovery_rate,
         CASE WHEN missing THEN 0.0 WHEN expected = 0 THEN NULL WHEN rate = 0 THEN 0.0 ELSE 1 - rate END
           AS loss_given_default,
         (missing OR expected = 0) AS fell_back
  FROM lgd),
flags AS (
  SELECT a.application_id,
    CASE WHEN p1.fell_back THEN false ELSE p1.score > 0.65 END AS f1,
    CASE WHEN p2.fell_back THEN false ELSE p2.score > 0.65 END AS f2,
    l.loss_given_default AS lgd
  FROM apps a JOIN pd1 p1 USING (application_id) JOIN pd2 p2 USING (application_id) JOIN lgd_out l USING (application_id)),
el AS (
  SELECT application_id,
    CASE WHEN lgd IS NULL THEN NULL WHEN f1 THEN (round_even(CAST(lgd AS DOUBLE) * 100, 0) / 100) ELSE 0.0 END AS expected_loss_v1,
    CASE WHEN lgd IS NULL THEN NULL WHEN f2 THEN (round_even(CAST(lgd AS DOUBLE) * 100, 0) / 100) ELSE 0.0 END AS expected_loss_v2
  FROM flags),
measures AS (
  SELECT a.application_id,
    CASE WHEN sg.fell_back THEN false ELSE coalesce(sg.z > 0, false) END AS customer_eligibility_flag,
    CASE WHEN p1.fell_back THEN 0.0 ELSE p1.score END AS probability_of_default_score_v1,
    CASE WHEN p1.fell_back THEN false ELSE p1.score > 0.65 END AS probability_of_default_flag_v1,
    p2.score AS probability_of_default_score_v2,
    CASE WHEN p2.fell_back THEN false ELSE p2.score > 0.65 END AS probability_of_default_flag_v2,
    cr.credit_score,
    l.loss_given_default, l.loss_given_default_recovery_rate,
    ead.score AS exposure_at_default,
    el.expected_loss_v1, el.expected_loss_v2,
    coalesce(el.expected_loss_v1 > 0.5, false) OR coalesce(el.expected_loss_v2 > 0.5, false) AS loan_eligibility_flag,
    list_filter([CASE WHEN sg.fell_back THEN 'segment' END, CASE WHEN p1.fell_back THEN 'pd_v1' END,
                 CASE WHEN p2.fell_back THEN 'pd_v2' END, CASE WHEN l.fell_back THEN 'lgd' END,
                 CASE WHEN ead.fell_back THEN 'ead' END], lambda x: x IS NOT NULL) AS errors
  FROM apps a JOIN seg sg USING (application_id) JOIN pd1 p1 USING (application_id) JOIN pd2 p2 USING (application_id)
    JOIN credit cr USING (application_id) JOIN lgd_out l USING (application_id) JOIN ead USING (application_id)
    JOIN el USING (application_id))
SELECT application_id, customer_eligibility_flag, probability_of_default_score_v1, probability_of_default_flag_v1,
  probability_of_default_score_v2, probability_of_default_flag_v2, credit_score, loss_given_default,
  loss_given_default_recovery_rate, exposure_at_default, expected_loss_v1, expected_loss_v2, loan_eligibility_flag, errors
FROM measures
