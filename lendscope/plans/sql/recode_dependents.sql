-- Dependents as a number: '3+' is 3; decimal text is its value; anything else null.
SELECT Loan_ID, source, CASE WHEN Dependents = '3+' THEN 3.0
  WHEN regexp_full_match(Dependents, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Dependents AS DOUBLE) END AS Dependents
FROM (SELECT Loan_ID, Dependents, 'train' AS source FROM segment_loans
      UNION ALL SELECT Loan_ID, Dependents, 'test' FROM segment_loans_test)
