-- The 50 most frequent values of each text column of segment_loans (ties by value).
SELECT column_name, value, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT column_name, value, count(*) AS count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value COLLATE "binary") AS rank
  FROM (SELECT 'Gender' AS column_name, Gender AS value FROM segment_loans
UNION ALL
SELECT 'Married' AS column_name, Married AS value FROM segment_loans
UNION ALL
SELECT 'Dependents' AS column_name, Dependents AS value FROM segment_loans
UNION ALL
SELECT 'Education' AS column_name, Education AS value FROM segment_loans
UNION ALL
SELECT 'Self_Employed' AS column_name, Self_Employed AS value FROM segment_loans
UNION ALL
SELECT 'Property_Area' AS column_name, Property_Area AS value FROM segment_loans
UNION ALL
SELECT 'Loan_Status' AS column_name, Loan_Status AS value FROM segment_loans) WHERE value IS NOT NULL GROUP BY column_name, value)
WHERE rank <= 50
