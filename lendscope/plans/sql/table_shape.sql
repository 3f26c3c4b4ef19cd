-- Rows (repeats included) and top-level columns of every credit table.
SELECT 'loan_applications' AS table_name, (SELECT count(*) FROM loan_applications) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'loan_applications') AS INTEGER) AS column_count
UNION ALL
SELECT 'decision_log' AS table_name, (SELECT count(*) FROM decision_log) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'decision_log') AS INTEGER) AS column_count
UNION ALL
SELECT 'home_loans' AS table_name, (SELECT count(*) FROM home_loans) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'home_loans') AS INTEGER) AS column_count
UNION ALL
SELECT 'home_loans_test' AS table_name, (SELECT count(*) FROM home_loans_test) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'home_loans_test') AS INTEGER) AS column_count
UNION ALL
SELECT 'credit_history' AS table_name, (SELECT count(*) FROM credit_history) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'credit_history') AS INTEGER) AS column_count
UNION ALL
SELECT 'segment_loans' AS table_name, (SELECT count(*) FROM segment_loans) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'segment_loans') AS INTEGER) AS column_count
UNION ALL
SELECT 'segment_loans_test' AS table_name, (SELECT count(*) FROM segment_loans_test) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'segment_loans_test') AS INTEGER) AS column_count
UNION ALL
SELECT 'scorecard' AS table_name, (SELECT count(*) FROM scorecard) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'scorecard') AS INTEGER) AS column_count
UNION ALL
SELECT 'states' AS table_name, (SELECT count(*) FROM states) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'states') AS INTEGER) AS column_count
UNION ALL
SELECT 'model_coefficients' AS table_name, (SELECT count(*) FROM model_coefficients) AS row_count, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'model_coefficients') AS INTEGER) AS column_count
