-- Segment numerics with nulls replaced by training medians.
WITH m AS (SELECT quantile_cont(ApplicantIncome, 0.5) AS "m_ApplicantIncome", quantile_cont(CoapplicantIncome, 0.5) AS "m_CoapplicantIncome", quantile_cont(LoanAmount, 0.5) AS "m_LoanAmount", quantile_cont(Loan_Amount_Term, 0.5) AS "m_Loan_Amount_Term", quantile_cont(Credit_History, 0.5) AS "m_Credit_History" FROM segment_loans),
t AS (SELECT *, 'train' AS source FROM segment_loans UNION ALL BY NAME SELECT *, 'test' AS source FROM segment_loans_test)
SELECT t.Loan_ID, t.source, coalesce(t.ApplicantIncome, m."m_ApplicantIncome") AS ApplicantIncome, coalesce(t.CoapplicantIncome, m."m_CoapplicantIncome") AS CoapplicantIncome, coalesce(t.LoanAmount, m."m_LoanAmount") AS LoanAmount, coalesce(t.Loan_Amount_Term, m."m_Loan_Amount_Term") AS Loan_Amount_Term, coalesce(t.Credit_History, m."m_Credit_History") AS Credit_History FROM t, m
