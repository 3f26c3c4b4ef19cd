-- Home-loan training rows without known-bad values (nulls kept).
SELECT * FROM home_loans
WHERE CODE_GENDER IS DISTINCT FROM 'XNA' AND AMT_INCOME_TOTAL IS DISTINCT FROM 117000000
