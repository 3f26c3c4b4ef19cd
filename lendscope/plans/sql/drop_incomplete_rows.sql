-- Segment training rows without any null.
SELECT * FROM segment_loans
WHERE Loan_ID IS NOT NULL AND Gender IS NOT NULL AND Married IS NOT NULL AND Dependents IS NOT NULL
  AND Education IS NOT NULL AND Self_Employed IS NOT NULL AND ApplicantIncome IS NOT NULL
  AND CoapplicantIncome IS NOT NULL AND LoanAmount IS NOT NULL AND Loan_Amount_Term IS NOT NULL
  AND Credit_History IS NOT NULL AND Property_Area IS NOT NULL AND Loan_Status IS NOT NULL
