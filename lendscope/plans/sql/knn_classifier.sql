-- Five nearest training applications (scaled, median-filled features; ties by Loan_ID) vote on each test application.
WITH m AS (SELECT quantile_cont(ApplicantIncome, 0.5) AS "m_ApplicantIncome", quantile_cont(CoapplicantIncome, 0.5) AS "m_CoapplicantIncome", quantile_cont(LoanAmount, 0.5) AS "m_LoanAmount", quantile_cont(Loan_Amount_Term, 0.5) AS "m_Loan_Amount_Term", quantile_cont(Credit_History, 0.5) AS "m_Credit_History" FROM segment_loans),
tr AS (SELECT segment_loans.Loan_ID, segment_loans.Loan_Status, coalesce(segment_loans.ApplicantIncome, m."m_ApplicantIncome") AS ApplicantIncome, coalesce(segment_loans.CoapplicantIncome, m."m_CoapplicantIncome") AS CoapplicantIncome, coalesce(segment_loans.LoanAmount, m."m_LoanAmount") AS LoanAmount, coalesce(segment_loans.Loan_Amount_Term, m."m_Loan_Amount_Term") AS Loan_Amount_Term, coalesce(segment_loans.Credit_History, m."m_Credit_History") AS Credit_History FROM segment_loans, m),
te AS (SELECT segment_loans_test.Loan_ID, coalesce(segment_loans_test.ApplicantIncome, m."m_ApplicantIncome") AS ApplicantIncome, coalesce(segment_loans_test.CoapplicantIncome, m."m_CoapplicantIncome") AS CoapplicantIncome, coalesce(segment_loans_test.LoanAmount, m."m_LoanAmount") AS LoanAmount, coalesce(segment_loans_test.Loan_Amount_Term, m."m_Loan_Amount_Term") AS Loan_Amount_Term, coalesce(segment_loans_test.Credit_History, m."m_Credit_History") AS Credit_History FROM segment_loans_test, m),
r AS (SELECT min(ApplicantIncome) AS "lo_ApplicantIncome", max(ApplicantIncome) AS "hi_ApplicantIncome", min(CoapplicantIncome) AS "lo_CoapplicantIncome", max(CoapplicantIncome) AS "hi_CoapplicantIncome", min(LoanAmount) AS "lo_LoanAmount", max(LoanAmount) AS "hi_LoanAmount", min(Loan_Amount_Term) AS "lo_Loan_Amount_Term", max(Loan_Amount_Term) AS "hi_Loan_Amount_Term", min(Credit_History) AS "lo_Credit_History", max(Credit_History) AS "hi_Credit_History" FROM tr),
d AS (SELECT q.Loan_ID AS q_id, p.Loan_ID AS p_id, p.Loan_Status, (CASE WHEN r."hi_ApplicantIncome" = r."lo_ApplicantIncome" THEN 0.0 ELSE (q.ApplicantIncome - r."lo_ApplicantIncome") / (r."hi_ApplicantIncome" - r."lo_ApplicantIncome") END - CASE WHEN r."hi_ApplicantIncome" = r."lo_ApplicantIncome" THEN 0.0 ELSE (p.ApplicantIncome - r."lo_ApplicantIncome") / (r."hi_ApplicantIncome" - r."lo_ApplicantIncome") END) * (CASE WHEN r."hi_ApplicantIncome" = r."lo_ApplicantIncome" THEN 0.0 ELSE (q.ApplicantIncome - r."lo_ApplicantIncome") / (r."hi_ApplicantIncome" - r."lo_ApplicantIncome") END - CASE WHEN r."hi_ApplicantIncome" = r."lo_ApplicantIncome" THEN 0.0 ELSE (p.ApplicantIncome - r."lo_ApplicantIncome") / (r."hi_ApplicantIncome" - r."lo_ApplicantIncome") END) + (CASE WHEN r."hi_CoapplicantIncome" = r."lo_CoapplicantIncome" THEN 0.0 ELSE (q.CoapplicantIncome - r."lo_CoapplicantIncome") / (r."hi_CoapplicantIncome" - r."lo_CoapplicantIncome") END - CASE WHEN r."hi_CoapplicantIncome" = r."lo_CoapplicantIncome" THEN 0.0 ELSE (p.CoapplicantIncome - r."lo_CoapplicantIncome") / (r."hi_CoapplicantIncome" - r."lo_CoapplicantIncome") END) * (CASE WHEN r."hi_CoapplicantIncome" = r."lo_CoapplicantIncome" THEN 0.0 ELSE (q.CoapplicantIncome - r."lo_CoapplicantIncome") / (r."hi_CoapplicantIncome" - r."lo_CoapplicantIncome") END - CASE WHEN r."hi_CoapplicantIncome" = r."lo_CoapplicantIncome" THEN 0.0 ELSE (p.CoapplicantIncome - r."lo_CoapplicantIncome") / (r."hi_CoapplicantIncome" - r."lo_CoapplicantIncome") END) + (CASE WHEN r."hi_LoanAmount" = r."lo_LoanAmount" THEN 0.0 ELSE (q.LoanAmount - r."lo_LoanAmount") / (r."hi_LoanAmount" - r."lo_LoanAmount") END - CASE WHEN r."hi_LoanAmount" = r."lo_LoanAmount" THEN 0.0 ELSE (p.LoanAmount - r."lo_LoanAmount") / (r."hi_LoanAmount" - r."lo_LoanAmount") END) * (CASE WHEN r."hi_LoanAmount" = r."lo_LoanAmount" THEN 0.0 ELSE (q.LoanAmount - r."lo_LoanAmount") / (r."hi_LoanAmount" - r."lo_LoanAmount") END - CASE WHEN r."hi_LoanAmount" = r."lo_LoanAmount" THEN 0.0 ELSE (p.LoanAmount - r."lo_LoanAmount") / (r."hi_LoanAmount" - r."lo_LoanAmount") END) + (CASE WHEN r."hi_Loan_Amount_Term" = r."lo_Loan_Amount_Term" THEN 0.0 ELSE (q.Loan_Amount_Term - r."lo_Loan_Amount_Term") / (r."hi_Loan_Amount_Term" - r."lo_Loan_Amount_Term") END - CASE WHEN r."hi_Loan_Amount_Term" = r."lo_Loan_Amount_Term" THEN 0.0 ELSE (p.Loan_Amount_Term - r."lo_Loan_Amount_Term") / (r."hi_Loan_Amount_Term" - r."lo_Loan_Amount_Term") END) * (CASE WHEN r."hi_Loan_Amount_Term" = r."lo_Loan_Amount_Term" THEN 0.0 ELSE (q.Loan_Amount_Term - r."lo_Loan_Amount_Term") / (r."hi_Loan_Amount_Term" - r."lo_Loan_Amount_Term") END - CASE WHEN r."hi_Loan_Amount_Term" = r."lo_Loan_Amount_Term" THEN 0.0 ELSE (p.Loan_Amount_Term - r."lo_Loan_Amount_Term") / (r."hi_Loan_Amount_Term" - r."lo_Loan_Amount_Term") END) + (CASE WHEN r."hi_Credit_History" = r."lo_Credit_History" THEN 0.0 ELSE (q.Credit_History - r."lo_Credit_History") / (r."hi_Credit_History" - r."lo_Credit_History") END - CASE WHEN r."hi_Credit_History" = r."lo_Credit_History" THEN 0.0 ELSE (p.Credit_History - r."lo_Credit_History") / (r."hi_Credit_History" - r."lo_Credit_History") END) * (CASE WHEN r."hi_Credit_History" = r."lo_Credit_History" THEN 0.0 ELSE (q.Credit_History - r."lo_Credit_History") / (r."hi_Credit_History" - r."lo_Credit_History") END - CASE WHEN r."hi_Credit_History" = r."lo_Credit_History" THEN 0.0 ELSE (p.Credit_History - r."lo_Credit_History") / (r."hi_Credit_History" - r."lo_Credit_History") END) AS d2 FROM te q, tr p, r),
top AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY q_id ORDER BY d2, p_id) <= 5)
SELECT q_id AS Loan_ID, avg(CASE WHEN Loan_Status = 'N' THEN 1.0 ELSE 0.0 END) AS p_reject,
  CASE WHEN avg(CASE WHEN Loan_Status = 'N' THEN 1.0 ELSE 0.0 END) > 0.5 THEN 'N' ELSE 'Y' END AS prediction
FROM top GROUP BY q_id
