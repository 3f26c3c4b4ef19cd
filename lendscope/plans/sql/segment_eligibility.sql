-- Segment eligibility from twelve derived features and the fixed customer_segment model.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1),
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
  FROM apps, sw)
SELECT application_id, CASE WHEN fell_back THEN NULL ELSE z END AS segment_score,
  CASE WHEN fell_back THEN false ELSE coalesce(z > 0, false) END AS customer_eligibility_flag, fell_back
FROM seg
