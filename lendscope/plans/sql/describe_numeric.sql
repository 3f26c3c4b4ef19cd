-- Count, mean, sample deviation, extremes and tail percentiles of each credit-history column.
SELECT 'SeriousDlqin2yrs' AS column_name, count(SeriousDlqin2yrs) AS count, avg(CAST(SeriousDlqin2yrs AS DOUBLE)) AS mean, stddev_samp(SeriousDlqin2yrs) AS std, CAST(min(SeriousDlqin2yrs) AS DOUBLE) AS min, quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(SeriousDlqin2yrs AS DOUBLE), 0.999) AS p999, CAST(max(SeriousDlqin2yrs) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'RevolvingUtilizationOfUnsecuredLines' AS column_name, count(RevolvingUtilizationOfUnsecuredLines) AS count, avg(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE)) AS mean, stddev_samp(RevolvingUtilizationOfUnsecuredLines) AS std, CAST(min(RevolvingUtilizationOfUnsecuredLines) AS DOUBLE) AS min, quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(RevolvingUtilizationOfUnsecuredLines AS DOUBLE), 0.999) AS p999, CAST(max(RevolvingUtilizationOfUnsecuredLines) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'age' AS column_name, count(age) AS count, avg(CAST(age AS DOUBLE)) AS mean, stddev_samp(age) AS std, CAST(min(age) AS DOUBLE) AS min, quantile_cont(CAST(age AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(age AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(age AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(age AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(age AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(age AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(age AS DOUBLE), 0.999) AS p999, CAST(max(age) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'NumberOfTime30_59DaysPastDueNotWorse' AS column_name, count(NumberOfTime30_59DaysPastDueNotWorse) AS count, avg(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE)) AS mean, stddev_samp(NumberOfTime30_59DaysPastDueNotWorse) AS std, CAST(min(NumberOfTime30_59DaysPastDueNotWorse) AS DOUBLE) AS min, quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(NumberOfTime30_59DaysPastDueNotWorse AS DOUBLE), 0.999) AS p999, CAST(max(NumberOfTime30_59DaysPastDueNotWorse) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'DebtRatio' AS column_name, count(DebtRatio) AS count, avg(CAST(DebtRatio AS DOUBLE)) AS mean, stddev_samp(DebtRatio) AS std, CAST(min(DebtRatio) AS DOUBLE) AS min, quantile_cont(CAST(DebtRatio AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(DebtRatio AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(DebtRatio AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(DebtRatio AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(DebtRatio AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(DebtRatio AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(DebtRatio AS DOUBLE), 0.999) AS p999, CAST(max(DebtRatio) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'MonthlyIncome' AS column_name, count(MonthlyIncome) AS count, avg(CAST(MonthlyIncome AS DOUBLE)) AS mean, stddev_samp(MonthlyIncome) AS std, CAST(min(MonthlyIncome) AS DOUBLE) AS min, quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(MonthlyIncome AS DOUBLE), 0.999) AS p999, CAST(max(MonthlyIncome) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'NumberOfOpenCreditLinesAndLoans' AS column_name, count(NumberOfOpenCreditLinesAndLoans) AS count, avg(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE)) AS mean, stddev_samp(NumberOfOpenCreditLinesAndLoans) AS std, CAST(min(NumberOfOpenCreditLinesAndLoans) AS DOUBLE) AS min, quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(NumberOfOpenCreditLinesAndLoans AS DOUBLE), 0.999) AS p999, CAST(max(NumberOfOpenCreditLinesAndLoans) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'NumberOfTimes90DaysLate' AS column_name, count(NumberOfTimes90DaysLate) AS count, avg(CAST(NumberOfTimes90DaysLate AS DOUBLE)) AS mean, stddev_samp(NumberOfTimes90DaysLate) AS std, CAST(min(NumberOfTimes90DaysLate) AS DOUBLE) AS min, quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(NumberOfTimes90DaysLate AS DOUBLE), 0.999) AS p999, CAST(max(NumberOfTimes90DaysLate) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'NumberRealEstateLoansOrLines' AS column_name, count(NumberRealEstateLoansOrLines) AS count, avg(CAST(NumberRealEstateLoansOrLines AS DOUBLE)) AS mean, stddev_samp(NumberRealEstateLoansOrLines) AS std, CAST(min(NumberRealEstateLoansOrLines) AS DOUBLE) AS min, quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(NumberRealEstateLoansOrLines AS DOUBLE), 0.999) AS p999, CAST(max(NumberRealEstateLoansOrLines) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'NumberOfTime60_89DaysPastDueNotWorse' AS column_name, count(NumberOfTime60_89DaysPastDueNotWorse) AS count, avg(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE)) AS mean, stddev_samp(NumberOfTime60_89DaysPastDueNotWorse) AS std, CAST(min(NumberOfTime60_89DaysPastDueNotWorse) AS DOUBLE) AS min, quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(NumberOfTime60_89DaysPastDueNotWorse AS DOUBLE), 0.999) AS p999, CAST(max(NumberOfTime60_89DaysPastDueNotWorse) AS DOUBLE) AS max FROM credit_history
UNION ALL
SELECT 'NumberOfDependents' AS column_name, count(NumberOfDependents) AS count, avg(CAST(NumberOfDependents AS DOUBLE)) AS mean, stddev_samp(NumberOfDependents) AS std, CAST(min(NumberOfDependents) AS DOUBLE) AS min, quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.95) AS p95, quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.99) AS p99, quantile_cont(CAST(NumberOfDependents AS DOUBLE), 0.999) AS p999, CAST(max(NumberOfDependents) AS DOUBLE) AS max FROM credit_history
