-- One indicator row per Loan_ID and kept category (categories from both tables, first dropped).
WITH t AS (SELECT *, 'train' AS source FROM segment_loans UNION ALL BY NAME SELECT *, 'test' AS source FROM segment_loans_test),
cats AS (SELECT col, v FROM (SELECT DISTINCT col, v FROM (SELECT 'Gender' AS col, Gender AS v FROM segment_loans UNION ALL SELECT 'Gender', Gender FROM segment_loans_test
UNION ALL
SELECT 'Married' AS col, Married AS v FROM segment_loans UNION ALL SELECT 'Married', Married FROM segment_loans_test
UNION ALL
SELECT 'Dependents' AS col, Dependents AS v FROM segment_loans UNION ALL SELECT 'Dependents', Dependents FROM segment_loans_test
UNION ALL
SELECT 'Education' AS col, Education AS v FROM segment_loans UNION ALL SELECT 'Education', Education FROM segment_loans_test
UNION ALL
SELECT 'Self_Employed' AS col, Self_Employed AS v FROM segment_loans UNION ALL SELECT 'Self_Employed', Self_Employed FROM segment_loans_test
UNION ALL
SELECT 'Property_Area' AS col, Property_Area AS v FROM segment_loans UNION ALL SELECT 'Property_Area', Property_Area FROM segment_loans_test) WHERE v IS NOT NULL)
         QUALIFY row_number() OVER (PARTITION BY col ORDER BY v) > 1),
rv AS (SELECT Loan_ID, source, 'Gender' AS col, Gender AS v FROM t
UNION ALL
SELECT Loan_ID, source, 'Married' AS col, Married AS v FROM t
UNION ALL
SELECT Loan_ID, source, 'Dependents' AS col, Dependents AS v FROM t
UNION ALL
SELECT Loan_ID, source, 'Education' AS col, Education AS v FROM t
UNION ALL
SELECT Loan_ID, source, 'Self_Employed' AS col, Self_Employed AS v FROM t
UNION ALL
SELECT Loan_ID, source, 'Property_Area' AS col, Property_Area AS v FROM t)
SELECT rv.Loan_ID, rv.source, cats.col || '_' || cats.v AS feature, CAST(coalesce(rv.v = cats.v, false) AS INTEGER) AS value
FROM rv JOIN cats ON rv.col = cats.col
