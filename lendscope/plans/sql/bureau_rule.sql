-- Bureau stage: credit score above 450.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1),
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
pts AS (SELECT feature_name, sum(score_final) AS p FROM scorecard GROUP BY feature_name),
credit AS (
  SELECT b.application_id, b.fell_back,
         CASE WHEN b.fell_back THEN 0.0 ELSE coalesce(sum(pts.p), 0.0) END AS credit_score
  FROM binned b
  LEFT JOIN (SELECT application_id, unnest(bins) AS n FROM binned) e ON e.application_id = b.application_id
  LEFT JOIN pts ON pts.feature_name = e.n
  GROUP BY b.application_id, b.fell_back)
SELECT application_id, false AS current_loans_exceeds_flag, false AS current_overdue_exceeds_flag,
  false AS current_outstanding_exceeds_flag, false AS current_balance_check_flag, false AS bureau_score_check_flag,
  false AS credit_score_check_flag, credit_score > 450 AS overall_bureau_elimination_success
FROM credit
