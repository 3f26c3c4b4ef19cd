-- Segment incomes and loan amounts capped in turn at training percentiles of the already capped values.
WITH t AS (SELECT *, 'train' AS source FROM segment_loans UNION ALL BY NAME SELECT *, 'test' AS source FROM segment_loans_test),
c1 AS (SELECT quantile_cont(ApplicantIncome, 0.99) AS a, quantile_cont(CoapplicantIncome, 0.99) AS c, quantile_cont(LoanAmount, 0.99) AS l FROM segment_loans),
t1 AS (SELECT CASE WHEN ApplicantIncome > c1.a THEN c1.a ELSE ApplicantIncome END AS ApplicantIncome,
              CASE WHEN CoapplicantIncome > c1.c THEN c1.c ELSE CoapplicantIncome END AS CoapplicantIncome,
              CASE WHEN LoanAmount > c1.l THEN c1.l ELSE LoanAmount END AS LoanAmount FROM segment_loans, c1),
c2 AS (SELECT quantile_cont(ApplicantIncome, 0.95) AS a, quantile_cont(CoapplicantIncome, 0.95) AS c, quantile_cont(LoanAmount, 0.95) AS l FROM t1),
t2 AS (SELECT CASE WHEN ApplicantIncome > c2.a THEN c2.a ELSE ApplicantIncome END AS ApplicantIncome,
              CASE WHEN LoanAmount > c2.l THEN c2.l ELSE LoanAmount END AS LoanAmount FROM t1, c2),
c3 AS (SELECT quantile_cont(ApplicantIncome, 0.90) AS a, quantile_cont(LoanAmount, 0.90) AS l FROM t2)
SELECT t.Loan_ID, t.source,
  CASE WHEN (CASE WHEN (CASE WHEN t.ApplicantIncome > c1.a THEN c1.a ELSE t.ApplicantIncome END) > c2.a THEN c2.a
             ELSE (CASE WHEN t.ApplicantIncome > c1.a THEN c1.a ELSE t.ApplicantIncome END) END) > c3.a THEN c3.a
       ELSE (CASE WHEN (CASE WHEN t.ApplicantIncome > c1.a THEN c1.a ELSE t.ApplicantIncome END) > c2.a THEN c2.a
             ELSE (CASE WHEN t.ApplicantIncome > c1.a THEN c1.a ELSE t.ApplicantIncome END) END) END AS ApplicantIncome,
  CASE WHEN (CASE WHEN t.CoapplicantIncome > c1.c THEN c1.c ELSE t.CoapplicantIncome END) > c2.c THEN c2.c
       ELSE (CASE WHEN t.CoapplicantIncome > c1.c THEN c1.c ELSE t.CoapplicantIncome END) END AS CoapplicantIncome,
  CASE WHEN (CASE WHEN (CASE WHEN t.LoanAmount > c1.l THEN c1.l ELSE t.LoanAmount END) > c2.l THEN c2.l
             ELSE (CASE WHEN t.LoanAmount > c1.l THEN c1.l ELSE t.LoanAmount END) END) > c3.l THEN c3.l
       ELSE (CASE WHEN (CASE WHEN t.LoanAmount > c1.l THEN c1.l ELSE t.LoanAmount END) > c2.l THEN c2.l
             ELSE (CASE WHEN t.LoanAmount > c1.l THEN c1.l ELSE t.LoanAmount END) END) END AS LoanAmount
FROM t, c1, c2, c3
