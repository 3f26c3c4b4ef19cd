-- Precision, recall, F1 and support per class, with macro and weighted averages.
WITH wts AS (SELECT feature, any_value(weight) AS weight FROM model_coefficients WHERE model = 'pd_v1' GROUP BY feature),
s AS (SELECT c.SeriousDlqin2yrs AS label,
  CASE WHEN 1 / (1 + exp(-(coalesce((SELECT weight FROM wts WHERE feature = '(intercept)'), 0) + coalesce((SELECT weight FROM wts WHERE feature = 'RevolvingUtilizationOfUnsecuredLines'), 0) * coalesce(c.RevolvingUtilizationOfUnsecuredLines, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'age'), 0) * coalesce(c.age, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTime30_59DaysPastDueNotWorse'), 0) * coalesce(c.NumberOfTime30_59DaysPastDueNotWorse, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'DebtRatio'), 0) * coalesce(c.DebtRatio, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'MonthlyIncome'), 0) * coalesce(c.MonthlyIncome, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfOpenCreditLinesAndLoans'), 0) * coalesce(c.NumberOfOpenCreditLinesAndLoans, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTimes90DaysLate'), 0) * coalesce(c.NumberOfTimes90DaysLate, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberRealEstateLoansOrLines'), 0) * coalesce(c.NumberRealEstateLoansOrLines, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTime60_89DaysPastDueNotWorse'), 0) * coalesce(c.NumberOfTime60_89DaysPastDueNotWorse, 0) + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfDependents'), 0) * coalesce(c.NumberOfDependents, 0)))) > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM credit_history c),
per AS (
  SELECT cls, 
    CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n END AS precision,
    CASE WHEN act_n = 0 THEN 0.0 ELSE tp / act_n END AS recall, act_n AS support
  FROM (SELECT cls,
          CAST(sum(CASE WHEN label = cls AND predicted = cls THEN 1 ELSE 0 END) AS DOUBLE) AS tp,
          sum(CASE WHEN predicted = cls THEN 1 ELSE 0 END) AS pred_n,
          sum(CASE WHEN label = cls THEN 1 ELSE 0 END) AS act_n
        FROM s, (VALUES (0), (1)) k(cls) GROUP BY cls)),
f AS (SELECT cls, precision, recall, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, support FROM per)
SELECT CAST(cls AS VARCHAR) AS class_label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
