-- Accuracy and error rate of the fixed pd_v1 model, as fractions and percents.
WITH wts AS (SELECT feature, any_value(weight) AS weight FROM model_coefficients WHERE model = 'pd_v1' GROUP BY feature),
s AS (SELECT c.SeriousDlqin2yrs AS label,
  CASE WHEN 1 / (1 + exp(-(coalesce((SELECT weight FROM wts WHERE feature = '(intercept)'), 0) + coalesce((SELECT weight FROM wts WHERE feature = 'RevolvingUtilizationOfUnsecuredLines'), 0) * coalesce(c.RevolvingUtilizationOfUnsecuredLines, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'age'), 0) * coalesce(c.age, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTime30_59DaysPastDueNotWorse'), 0) * coalesce(c.NumberOfTime30_59DaysPastDueNotWorse, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'DebtRatio'), 0) * coalesce(c.DebtRatio, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'MonthlyIncome'), 0) * coalesce(c.MonthlyIncome, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfOpenCreditLinesAndLoans'), 0) * coalesce(c.NumberOfOpenCreditLinesAndLoans, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTimes90DaysLate'), 0) * coalesce(c.NumberOfTimes90DaysLate, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberRealEstateLoansOrLines'), 0) * coalesce(c.NumberRealEstateLoansOrLines, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTime60_89DaysPastDueNotWorse'), 0) * coalesce(c.NumberOfTime60_89DaysPastDueNotWorse, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfDependents'), 0) * coalesce(c.NumberOfDependents, 0)))) > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM credit_history c)
SELECT avg(CAST(label = predicted AS DOUBLE)) AS accuracy, 1 - avg(CAST(label = predicted AS DOUBLE)) AS error_rate,
  100 * avg(CAST(label = predicted AS DOUBLE)) AS accuracy_percent, 100 * (1 - avg(CAST(label = predicted AS DOUBLE))) AS error_percent
FROM s
