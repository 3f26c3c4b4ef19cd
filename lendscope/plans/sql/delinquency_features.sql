-- The ten delinquency-model features of each application.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1)
SELECT application_id,
  0.0 AS "RevolvingUtilizationOfUnsecuredLines",
  CAST((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND TRY_CAST(split_part(date_of_birth, '-', 3) AS INTEGER) >= 1 THEN CAST(trunc(date_diff('day', CAST(try_strptime(split_part(date_of_birth, '-', 3) || '-' || lpad(split_part(date_of_birth, '-', 2), 2, '0') || '-' || lpad(split_part(date_of_birth, '-', 1), 2, '0'), '%Y-%m-%d') AS DATE), DATE '2026-07-01') / 365.0) AS INTEGER) END) AS DOUBLE) AS "age",
  0.0 AS "NumberOfTime30_59DaysPastDueNotWorse",
  0.0 AS "DebtRatio",
  annual_income / 12 AS "MonthlyIncome",
  existing_loans_count AS "NumberOfOpenCreditLinesAndLoans",
  0.0 AS "NumberOfTimes90DaysLate",
  CASE WHEN existing_home_loan_flag THEN 1.0 ELSE 0.0 END AS "NumberRealEstateLoansOrLines",
  0.0 AS "NumberOfTime60_89DaysPastDueNotWorse",
  dependents AS "NumberOfDependents"
FROM apps
