-- Rows missing k values, for every k >= 1.
SELECT CAST(k AS INTEGER) AS nulls_in_row, count(*) AS rows FROM (SELECT CAST(row_id IS NULL AS INTEGER) + CAST(SeriousDlqin2yrs IS NULL AS INTEGER) + CAST(RevolvingUtilizationOfUnsecuredLines IS NULL AS INTEGER) + CAST(age IS NULL AS INTEGER) + CAST(NumberOfTime30_59DaysPastDueNotWorse IS NULL AS INTEGER) + CAST(DebtRatio IS NULL AS INTEGER) + CAST(MonthlyIncome IS NULL AS INTEGER) + CAST(NumberOfOpenCreditLinesAndLoans IS NULL AS INTEGER) + CAST(NumberOfTimes90DaysLate IS NULL AS INTEGER) + CAST(NumberRealEstateLoansOrLines IS NULL AS INTEGER) + CAST(NumberOfTime60_89DaysPastDueNotWorse IS NULL AS INTEGER) + CAST(NumberOfDependents IS NULL AS INTEGER) AS k FROM credit_history) WHERE k > 0 GROUP BY k
