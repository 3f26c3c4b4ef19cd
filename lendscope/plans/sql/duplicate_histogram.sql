-- Group sizes of identical credit-history records (row id ignored, rows with a null skipped).
SELECT occurrences, count(*) AS distinct_rows FROM (
  SELECT count(*) AS occurrences FROM credit_history
  WHERE SeriousDlqin2yrs IS NOT NULL AND RevolvingUtilizationOfUnsecuredLines IS NOT NULL AND age IS NOT NULL AND NumberOfTime30_59DaysPastDueNotWorse IS NOT NULL AND DebtRatio IS NOT NULL AND MonthlyIncome IS NOT NULL AND NumberOfOpenCreditLinesAndLoans IS NOT NULL AND NumberOfTimes90DaysLate IS NOT NULL AND NumberRealEstateLoansOrLines IS NOT NULL AND NumberOfTime60_89DaysPastDueNotWorse IS NOT NULL AND NumberOfDependents IS NOT NULL
  GROUP BY SeriousDlqin2yrs, RevolvingUtilizationOfUnsecuredLines, age, NumberOfTime30_59DaysPastDueNotWorse, DebtRatio, MonthlyIncome, NumberOfOpenCreditLinesAndLoans, NumberOfTimes90DaysLate, NumberRealEstateLoansOrLines, NumberOfTime60_89DaysPastDueNotWorse, NumberOfDependents)
GROUP BY occurrences
