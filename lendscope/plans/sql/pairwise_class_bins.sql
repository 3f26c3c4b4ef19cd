-- Rows per pair of binned segment numerics and loan status.
WITH r AS (SELECT min(ApplicantIncome) AS "lo_ApplicantIncome", max(ApplicantIncome) AS "hi_ApplicantIncome", min(CoapplicantIncome) AS "lo_CoapplicantIncome", max(CoapplicantIncome) AS "hi_CoapplicantIncome", min(LoanAmount) AS "lo_LoanAmount", max(LoanAmount) AS "hi_LoanAmount", min(Loan_Amount_Term) AS "lo_Loan_Amount_Term", max(Loan_Amount_Term) AS "hi_Loan_Amount_Term", min(Credit_History) AS "lo_Credit_History", max(Credit_History) AS "hi_Credit_History" FROM segment_loans)
SELECT column_x, column_y, bin_x, bin_y, Loan_Status, count(*) AS rows FROM (
SELECT 'ApplicantIncome' AS column_x, 'CoapplicantIncome' AS column_y, CASE WHEN r."hi_ApplicantIncome" = r."lo_ApplicantIncome" THEN 0 ELSE CAST(least(floor(10 * (ApplicantIncome - r."lo_ApplicantIncome") / (r."hi_ApplicantIncome" - r."lo_ApplicantIncome")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_CoapplicantIncome" = r."lo_CoapplicantIncome" THEN 0 ELSE CAST(least(floor(10 * (CoapplicantIncome - r."lo_CoapplicantIncome") / (r."hi_CoapplicantIncome" - r."lo_CoapplicantIncome")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE ApplicantIncome IS NOT NULL AND CoapplicantIncome IS NOT NULL
UNION ALL SELECT 'ApplicantIncome' AS column_x, 'LoanAmount' AS column_y, CASE WHEN r."hi_ApplicantIncome" = r."lo_ApplicantIncome" THEN 0 ELSE CAST(least(floor(10 * (ApplicantIncome - r."lo_ApplicantIncome") / (r."hi_ApplicantIncome" - r."lo_ApplicantIncome")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_LoanAmount" = r."lo_LoanAmount" THEN 0 ELSE CAST(least(floor(10 * (LoanAmount - r."lo_LoanAmount") / (r."hi_LoanAmount" - r."lo_LoanAmount")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE ApplicantIncome IS NOT NULL AND LoanAmount IS NOT NULL
UNION ALL SELECT 'ApplicantIncome' AS column_x, 'Loan_Amount_Term' AS column_y, CASE WHEN r."hi_ApplicantIncome" = r."lo_ApplicantIncome" THEN 0 ELSE CAST(least(floor(10 * (ApplicantIncome - r."lo_ApplicantIncome") / (r."hi_ApplicantIncome" - r."lo_ApplicantIncome")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_Loan_Amount_Term" = r."lo_Loan_Amount_Term" THEN 0 ELSE CAST(least(floor(10 * (Loan_Amount_Term - r."lo_Loan_Amount_Term") / (r."hi_Loan_Amount_Term" - r."lo_Loan_Amount_Term")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE ApplicantIncome IS NOT NULL AND Loan_Amount_Term IS NOT NULL
UNION ALL SELECT 'ApplicantIncome' AS column_x, 'Credit_History' AS column_y, CASE WHEN r."hi_ApplicantIncome" = r."lo_ApplicantIncome" THEN 0 ELSE CAST(least(floor(10 * (ApplicantIncome - r."lo_ApplicantIncome") / (r."hi_ApplicantIncome" - r."lo_ApplicantIncome")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_Credit_History" = r."lo_Credit_History" THEN 0 ELSE CAST(least(floor(10 * (Credit_History - r."lo_Credit_History") / (r."hi_Credit_History" - r."lo_Credit_History")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE ApplicantIncome IS NOT NULL AND Credit_History IS NOT NULL
UNION ALL SELECT 'CoapplicantIncome' AS column_x, 'LoanAmount' AS column_y, CASE WHEN r."hi_CoapplicantIncome" = r."lo_CoapplicantIncome" THEN 0 ELSE CAST(least(floor(10 * (CoapplicantIncome - r."lo_CoapplicantIncome") / (r."hi_CoapplicantIncome" - r."lo_CoapplicantIncome")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_LoanAmount" = r."lo_LoanAmount" THEN 0 ELSE CAST(least(floor(10 * (LoanAmount - r."lo_LoanAmount") / (r."hi_LoanAmount" - r."lo_LoanAmount")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE CoapplicantIncome IS NOT NULL AND LoanAmount IS NOT NULL
UNION ALL SELECT 'CoapplicantIncome' AS column_x, 'Loan_Amount_Term' AS column_y, CASE WHEN r."hi_CoapplicantIncome" = r."lo_CoapplicantIncome" THEN 0 ELSE CAST(least(floor(10 * (CoapplicantIncome - r."lo_CoapplicantIncome") / (r."hi_CoapplicantIncome" - r."lo_CoapplicantIncome")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_Loan_Amount_Term" = r."lo_Loan_Amount_Term" THEN 0 ELSE CAST(least(floor(10 * (Loan_Amount_Term - r."lo_Loan_Amount_Term") / (r."hi_Loan_Amount_Term" - r."lo_Loan_Amount_Term")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE CoapplicantIncome IS NOT NULL AND Loan_Amount_Term IS NOT NULL
UNION ALL SELECT 'CoapplicantIncome' AS column_x, 'Credit_History' AS column_y, CASE WHEN r."hi_CoapplicantIncome" = r."lo_CoapplicantIncome" THEN 0 ELSE CAST(least(floor(10 * (CoapplicantIncome - r."lo_CoapplicantIncome") / (r."hi_CoapplicantIncome" - r."lo_CoapplicantIncome")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_Credit_History" = r."lo_Credit_History" THEN 0 ELSE CAST(least(floor(10 * (Credit_History - r."lo_Credit_History") / (r."hi_Credit_History" - r."lo_Credit_History")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE CoapplicantIncome IS NOT NULL AND Credit_History IS NOT NULL
UNION ALL SELECT 'LoanAmount' AS column_x, 'Loan_Amount_Term' AS column_y, CASE WHEN r."hi_LoanAmount" = r."lo_LoanAmount" THEN 0 ELSE CAST(least(floor(10 * (LoanAmount - r."lo_LoanAmount") / (r."hi_LoanAmount" - r."lo_LoanAmount")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_Loan_Amount_Term" = r."lo_Loan_Amount_Term" THEN 0 ELSE CAST(least(floor(10 * (Loan_Amount_Term - r."lo_Loan_Amount_Term") / (r."hi_Loan_Amount_Term" - r."lo_Loan_Amount_Term")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE LoanAmount IS NOT NULL AND Loan_Amount_Term IS NOT NULL
UNION ALL SELECT 'LoanAmount' AS column_x, 'Credit_History' AS column_y, CASE WHEN r."hi_LoanAmount" = r."lo_LoanAmount" THEN 0 ELSE CAST(least(floor(10 * (LoanAmount - r."lo_LoanAmount") / (r."hi_LoanAmount" - r."lo_LoanAmount")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_Credit_History" = r."lo_Credit_History" THEN 0 ELSE CAST(least(floor(10 * (Credit_History - r."lo_Credit_History") / (r."hi_Credit_History" - r."lo_Credit_History")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE LoanAmount IS NOT NULL AND Credit_History IS NOT NULL
UNION ALL SELECT 'Loan_Amount_Term' AS column_x, 'Credit_History' AS column_y, CASE WHEN r."hi_Loan_Amount_Term" = r."lo_Loan_Amount_Term" THEN 0 ELSE CAST(least(floor(10 * (Loan_Amount_Term - r."lo_Loan_Amount_Term") / (r."hi_Loan_Amount_Term" - r."lo_Loan_Amount_Term")), 9) AS INTEGER) END AS bin_x, CASE WHEN r."hi_Credit_History" = r."lo_Credit_History" THEN 0 ELSE CAST(least(floor(10 * (Credit_History - r."lo_Credit_History") / (r."hi_Credit_History" - r."lo_Credit_History")), 9) AS INTEGER) END AS bin_y, Loan_Status FROM segment_loans, r WHERE Loan_Amount_Term IS NOT NULL AND Credit_History IS NOT NULL
) GROUP BY ALL
