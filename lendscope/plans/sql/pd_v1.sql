-- First default probability (class 0 as served) from the delinquency features and the fixed pd_v1 model.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1),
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
  FROM feats f, p1w)
SELECT application_id,
  CASE WHEN fell_back THEN 0.0 ELSE score END AS probability_of_default_score_v1,
  CASE WHEN fell_back THEN false ELSE score > 0.65 END AS probability_of_default_flag_v1, fell_back
FROM pd1
