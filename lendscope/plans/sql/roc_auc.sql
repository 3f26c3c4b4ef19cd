-- Ranking quality of the fixed pd_v1 model on the delinquency table (ties count half).
WITH wts AS (SELECT feature, any_value(weight) AS weight FROM model_coefficients WHERE model = 'pd_v1' GROUP BY feature),
s AS (
  SELECT c.row_id, c.SeriousDlqin2yrs AS label,
    1 / (1 + exp(-(coalesce((SELECT weight FROM wts WHERE feature = '(intercept)'), 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'RevolvingUtilizationOfUnsecuredLines'), 0) * coalesce(c.RevolvingUtilizationOfUnsecuredLines, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'age'), 0) * coalesce(c.age, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTime30_59DaysPastDueNotWorse'), 0) * coalesce(c.NumberOfTime30_59DaysPastDueNotWorse, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'DebtRatio'), 0) * coalesce(c.DebtRatio, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'MonthlyIncome'), 0) * coalesce(c.MonthlyIncome, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfOpenCreditLinesAndLoans'), 0) * coalesce(c.NumberOfOpenCreditLinesAndLoans, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTimes90DaysLate'), 0) * coalesce(c.NumberOfTimes90DaysLate, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'NumberRealEstateLoansOrLines'), 0) * coalesce(c.NumberRealEstateLoansOrLines, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfTime60_89DaysPastDueNotWorse'), 0) * coalesce(c.NumberOfTime60_89DaysPastDueNotWorse, 0)
      + coalesce((SELECT weight FROM wts WHERE feature = 'NumberOfDependents'), 0) * coalesce(c.NumberOfDependents, 0)))) AS score
  FROM credit_history c),
per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY score),
acc AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
  CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM acc
