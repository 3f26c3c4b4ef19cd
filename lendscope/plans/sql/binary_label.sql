-- Rejected loan (status exactly 'N') is 1, everything else 0.
SELECT Loan_ID, CASE WHEN Loan_Status = 'N' THEN 1 ELSE 0 END AS label FROM segment_loans
