-- Box statistics and upper percentiles of segment incomes and loan amounts.
SELECT 'ApplicantIncome' AS column_name, q.q1, q.med AS median, q.q3,
  (SELECT min(ApplicantIncome) FROM segment_loans WHERE ApplicantIncome >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  (SELECT max(ApplicantIncome) FROM segment_loans WHERE ApplicantIncome <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  (SELECT count(*) FROM segment_loans WHERE ApplicantIncome < q.q1 - 1.5 * (q.q3 - q.q1) OR ApplicantIncome > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers,
  q.p95, q.p96, q.p97, q.p98, q.p99
FROM (SELECT quantile_cont(ApplicantIncome, 0.25) AS q1, quantile_cont(ApplicantIncome, 0.5) AS med, quantile_cont(ApplicantIncome, 0.75) AS q3,
  quantile_cont(ApplicantIncome, 0.95) AS p95, quantile_cont(ApplicantIncome, 0.96) AS p96, quantile_cont(ApplicantIncome, 0.97) AS p97,
  quantile_cont(ApplicantIncome, 0.98) AS p98, quantile_cont(ApplicantIncome, 0.99) AS p99 FROM segment_loans) q
UNION ALL
SELECT 'CoapplicantIncome' AS column_name, q.q1, q.med AS median, q.q3,
  (SELECT min(CoapplicantIncome) FROM segment_loans WHERE CoapplicantIncome >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  (SELECT max(CoapplicantIncome) FROM segment_loans WHERE CoapplicantIncome <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  (SELECT count(*) FROM segment_loans WHERE CoapplicantIncome < q.q1 - 1.5 * (q.q3 - q.q1) OR CoapplicantIncome > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers,
  q.p95, q.p96, q.p97, q.p98, q.p99
FROM (SELECT quantile_cont(CoapplicantIncome, 0.25) AS q1, quantile_cont(CoapplicantIncome, 0.5) AS med, quantile_cont(CoapplicantIncome, 0.75) AS q3,
  quantile_cont(CoapplicantIncome, 0.95) AS p95, quantile_cont(CoapplicantIncome, 0.96) AS p96, quantile_cont(CoapplicantIncome, 0.97) AS p97,
  quantile_cont(CoapplicantIncome, 0.98) AS p98, quantile_cont(CoapplicantIncome, 0.99) AS p99 FROM segment_loans) q
UNION ALL
SELECT 'LoanAmount' AS column_name, q.q1, q.med AS median, q.q3,
  (SELECT min(LoanAmount) FROM segment_loans WHERE LoanAmount >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  (SELECT max(LoanAmount) FROM segment_loans WHERE LoanAmount <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  (SELECT count(*) FROM segment_loans WHERE LoanAmount < q.q1 - 1.5 * (q.q3 - q.q1) OR LoanAmount > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers,
  q.p95, q.p96, q.p97, q.p98, q.p99
FROM (SELECT quantile_cont(LoanAmount, 0.25) AS q1, quantile_cont(LoanAmount, 0.5) AS med, quantile_cont(LoanAmount, 0.75) AS q3,
  quantile_cont(LoanAmount, 0.95) AS p95, quantile_cont(LoanAmount, 0.96) AS p96, quantile_cont(LoanAmount, 0.97) AS p97,
  quantile_cont(LoanAmount, 0.98) AS p98, quantile_cont(LoanAmount, 0.99) AS p99 FROM segment_loans) q
