-- Segment categoricals with nulls replaced by the training mode (ties to the smallest value).
WITH "mode_Gender" AS (SELECT Gender AS v FROM segment_loans WHERE Gender IS NOT NULL GROUP BY Gender ORDER BY count(*) DESC, Gender COLLATE "binary" LIMIT 1),
"mode_Married" AS (SELECT Married AS v FROM segment_loans WHERE Married IS NOT NULL GROUP BY Married ORDER BY count(*) DESC, Married COLLATE "binary" LIMIT 1),
"mode_Dependents" AS (SELECT Dependents AS v FROM segment_loans WHERE Dependents IS NOT NULL GROUP BY Dependents ORDER BY count(*) DESC, Dependents COLLATE "binary" LIMIT 1),
"mode_Education" AS (SELECT Education AS v FROM segment_loans WHERE Education IS NOT NULL GROUP BY Education ORDER BY count(*) DESC, Education COLLATE "binary" LIMIT 1),
"mode_Self_Employed" AS (SELECT Self_Employed AS v FROM segment_loans WHERE Self_Employed IS NOT NULL GROUP BY Self_Employed ORDER BY count(*) DESC, Self_Employed COLLATE "binary" LIMIT 1),
"mode_Property_Area" AS (SELECT Property_Area AS v FROM segment_loans WHERE Property_Area IS NOT NULL GROUP BY Property_Area ORDER BY count(*) DESC, Property_Area COLLATE "binary" LIMIT 1),
t AS (SELECT *, 'train' AS source FROM segment_loans UNION ALL BY NAME SELECT *, 'test' AS source FROM segment_loans_test)
SELECT t.Loan_ID, t.source, coalesce(t.Gender, (SELECT v FROM "mode_Gender")) AS Gender, coalesce(t.Married, (SELECT v FROM "mode_Married")) AS Married, coalesce(t.Dependents, (SELECT v FROM "mode_Dependents")) AS Dependents, coalesce(t.Education, (SELECT v FROM "mode_Education")) AS Education, coalesce(t.Self_Employed, (SELECT v FROM "mode_Self_Employed")) AS Self_Employed, coalesce(t.Property_Area, (SELECT v FROM "mode_Property_Area")) AS Property_Area FROM t
