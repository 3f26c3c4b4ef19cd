-- Values outside the k = 3 interquartile fences per credit-history column, ranked.
SELECT column_name, outliers, CAST(row_number() OVER (ORDER BY outliers DESC, pos) AS INTEGER) AS rank FROM (
SELECT 'SeriousDlqin2yrs' AS column_name, 0 AS pos, count(*) FILTER (WHERE CAST(SeriousDlqin2yrs AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(SeriousDlqin2yrs AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'RevolvingUtilizationOfUnsecuredLines' AS column_name, 1 AS pos, count(*) FILTER (WHERE CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'age' AS column_name, 2 AS pos, count(*) FILTER (WHERE CAST(age AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(age AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(age AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(age AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'NumberOfTime30_59DaysPastDueNotWorse' AS column_name, 3 AS pos, count(*) FILTER (WHERE CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'DebtRatio' AS column_name, 4 AS pos, count(*) FILTER (WHERE CAST(DebtRatio AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(DebtRatio AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(DebtRatio AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(DebtRatio AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'MonthlyIncome' AS column_name, 5 AS pos, count(*) FILTER (WHERE CAST(MonthlyIncome AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(MonthlyIncome AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'NumberOfOpenCreditLinesAndLoans' AS column_name, 6 AS pos, count(*) FILTER (WHERE CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'NumberOfTimes90DaysLate' AS column_name, 7 AS pos, count(*) FILTER (WHERE CAST(NumberOfTimes90DaysLate AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(NumberOfTimes90DaysLate AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'NumberRealEstateLoansOrLines' AS column_name, 8 AS pos, count(*) FILTER (WHERE CAST(NumberRealEstateLoansOrLines AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(NumberRealEstateLoansOrLines AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'NumberOfTime60_89DaysPastDueNotWorse' AS column_name, 9 AS pos, count(*) FILTER (WHERE CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.75) AS q3 FROM credit_history) q
UNION ALL
SELECT 'NumberOfDependents' AS column_name, 10 AS pos, count(*) FILTER (WHERE CAST(NumberOfDependents AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(NumberOfDependents AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)) AS outliers FROM credit_history, (SELECT quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.75) AS q3 FROM credit_history) q
) WHERE outliers > 0
