-- Posterior default probability of every credit-history row under Gaussian naive Bayes.
WITH m AS (SELECT quantile_cont(RevolvingUtilizationOfUnsecuredLines, 0.5) AS "m_RevolvingUtilizationOfUnsecuredLines", quantile_cont(age, 0.5) AS "m_age", quantile_cont(NumberOfTime30_59DaysPastDueNotWorse, 0.5) AS "m_NumberOfTime30_59DaysPastDueNotWorse", quantile_cont(DebtRatio, 0.5) AS "m_DebtRatio", quantile_cont(MonthlyIncome, 0.5) AS "m_MonthlyIncome", quantile_cont(NumberOfOpenCreditLinesAndLoans, 0.5) AS "m_NumberOfOpenCreditLinesAndLoans", quantile_cont(NumberOfTimes90DaysLate, 0.5) AS "m_NumberOfTimes90DaysLate", quantile_cont(NumberRealEstateLoansOrLines, 0.5) AS "m_NumberRealEstateLoansOrLines", quantile_cont(NumberOfTime60_89DaysPastDueNotWorse, 0.5) AS "m_NumberOfTime60_89DaysPastDueNotWorse", quantile_cont(NumberOfDependents, 0.5) AS "m_NumberOfDependents" FROM credit_history),
x AS (SELECT c.row_id, c.SeriousDlqin2yrs AS y, coalesce(c.RevolvingUtilizationOfUnsecuredLines, m."m_RevolvingUtilizationOfUnsecuredLines") AS RevolvingUtilizationOfUnsecuredLines, coalesce(c.age, m."m_age") AS age, coalesce(c.NumberOfTime30_59DaysPastDueNotWorse, m."m_NumberOfTime30_59DaysPastDueNotWorse") AS NumberOfTime30_59DaysPastDueNotWorse, coalesce(c.DebtRatio, m."m_DebtRatio") AS DebtRatio, coalesce(c.MonthlyIncome, m."m_MonthlyIncome") AS MonthlyIncome, coalesce(c.NumberOfOpenCreditLinesAndLoans, m."m_NumberOfOpenCreditLinesAndLoans") AS NumberOfOpenCreditLinesAndLoans, coalesce(c.NumberOfTimes90DaysLate, m."m_NumberOfTimes90DaysLate") AS NumberOfTimes90DaysLate, coalesce(c.NumberRealEstateLoansOrLines, m."m_NumberRealEstateLoansOrLines") AS NumberRealEstateLoansOrLines, coalesce(c.NumberOfTime60_89DaysPastDueNotWorse, m."m_NumberOfTime60_89DaysPastDueNotWorse") AS NumberOfTime60_89DaysPastDueNotWorse, coalesce(c.NumberOfDependents, m."m_NumberOfDependents") AS NumberOfDependents FROM credit_history c, m),
e AS (SELECT 1e-9 * greatest(var_pop(RevolvingUtilizationOfUnsecuredLines) , var_pop(age) , var_pop(NumberOfTime30_59DaysPastDueNotWorse) , var_pop(DebtRatio) , var_pop(MonthlyIncome) , var_pop(NumberOfOpenCreditLinesAndLoans) , var_pop(NumberOfTimes90DaysLate) , var_pop(NumberRealEstateLoansOrLines) , var_pop(NumberOfTime60_89DaysPastDueNotWorse) , var_pop(NumberOfDependents)) AS eps FROM x),
st AS (SELECT y, count(*) * 1.0 / (SELECT count(*) FROM x) AS prior, avg(RevolvingUtilizationOfUnsecuredLines) AS "mu_RevolvingUtilizationOfUnsecuredLines", var_pop(RevolvingUtilizationOfUnsecuredLines) AS "v_RevolvingUtilizationOfUnsecuredLines", avg(age) AS "mu_age", var_pop(age) AS "v_age", avg(NumberOfTime30_59DaysPastDueNotWorse) AS "mu_NumberOfTime30_59DaysPastDueNotWorse", var_pop(NumberOfTime30_59DaysPastDueNotWorse) AS "v_NumberOfTime30_59DaysPastDueNotWorse", avg(DebtRatio) AS "mu_DebtRatio", var_pop(DebtRatio) AS "v_DebtRatio", avg(MonthlyIncome) AS "mu_MonthlyIncome", var_pop(MonthlyIncome) AS "v_MonthlyIncome", avg(NumberOfOpenCreditLinesAndLoans) AS "mu_NumberOfOpenCreditLinesAndLoans", var_pop(NumberOfOpenCreditLinesAndLoans) AS "v_NumberOfOpenCreditLinesAndLoans", avg(NumberOfTimes90DaysLate) AS "mu_NumberOfTimes90DaysLate", var_pop(NumberOfTimes90DaysLate) AS "v_NumberOfTimes90DaysLate", avg(NumberRealEstateLoansOrLines) AS "mu_NumberRealEstateLoansOrLines", var_pop(NumberRealEstateLoansOrLines) AS "v_NumberRealEstateLoansOrLines", avg(NumberOfTime60_89DaysPastDueNotWorse) AS "mu_NumberOfTime60_89DaysPastDueNotWorse", var_pop(NumberOfTime60_89DaysPastDueNotWorse) AS "v_NumberOfTime60_89DaysPastDueNotWorse", avg(NumberOfDependents) AS "mu_NumberOfDependents", var_pop(NumberOfDependents) AS "v_NumberOfDependents" FROM x GROUP BY y),
s0 AS (SELECT * FROM st WHERE y = 0), s1 AS (SELECT * FROM st WHERE y = 1)
SELECT x.row_id, 1 / (1 + exp((ln(s0.prior) + (-0.5 * ln(2 * pi() * (s0."v_RevolvingUtilizationOfUnsecuredLines" + e.eps)) - (x.RevolvingUtilizationOfUnsecuredLines - s0."mu_RevolvingUtilizationOfUnsecuredLines") ^ 2 / (2 * (s0."v_RevolvingUtilizationOfUnsecuredLines" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_age" + e.eps)) - (x.age - s0."mu_age") ^ 2 / (2 * (s0."v_age" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_NumberOfTime30_59DaysPastDueNotWorse" + e.eps)) - (x.NumberOfTime30_59DaysPastDueNotWorse - s0."mu_NumberOfTime30_59DaysPastDueNotWorse") ^ 2 / (2 * (s0."v_NumberOfTime30_59DaysPastDueNotWorse" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_DebtRatio" + e.eps)) - (x.DebtRatio - s0."mu_DebtRatio") ^ 2 / (2 * (s0."v_DebtRatio" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_MonthlyIncome" + e.eps)) - (x.MonthlyIncome - s0."mu_MonthlyIncome") ^ 2 / (2 * (s0."v_MonthlyIncome" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_NumberOfOpenCreditLinesAndLoans" + e.eps)) - (x.NumberOfOpenCreditLinesAndLoans - s0."mu_NumberOfOpenCreditLinesAndLoans") ^ 2 / (2 * (s0."v_NumberOfOpenCreditLinesAndLoans" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_NumberOfTimes90DaysLate" + e.eps)) - (x.NumberOfTimes90DaysLate - s0."mu_NumberOfTimes90DaysLate") ^ 2 / (2 * (s0."v_NumberOfTimes90DaysLate" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_NumberRealEstateLoansOrLines" + e.eps)) - (x.NumberRealEstateLoansOrLines - s0."mu_NumberRealEstateLoansOrLines") ^ 2 / (2 * (s0."v_NumberRealEstateLoansOrLines" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_NumberOfTime60_89DaysPastDueNotWorse" + e.eps)) - (x.NumberOfTime60_89DaysPastDueNotWorse - s0."mu_NumberOfTime60_89DaysPastDueNotWorse") ^ 2 / (2 * (s0."v_NumberOfTime60_89DaysPastDueNotWorse" + e.eps))) + (-0.5 * ln(2 * pi() * (s0."v_NumberOfDependents" + e.eps)) - (x.NumberOfDependents - s0."mu_NumberOfDependents") ^ 2 / (2 * (s0."v_NumberOfDependents" + e.eps)))) - (ln(s1.prior) + (-0.5 * ln(2 * pi() * (s1."v_RevolvingUtilizationOfUnsecuredLines" + e.eps)) - (x.RevolvingUtilizationOfUnsecuredLines - s1."mu_RevolvingUtilizationOfUnsecuredLines") ^ 2 / (2 * (s1."v_RevolvingUtilizationOfUnsecuredLines" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_age" + e.eps)) - (x.age - s1."mu_age") ^ 2 / (2 * (s1."v_age" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_NumberOfTime30_59DaysPastDueNotWorse" + e.eps)) - (x.NumberOfTime30_59DaysPastDueNotWorse - s1."mu_NumberOfTime30_59DaysPastDueNotWorse") ^ 2 / (2 * (s1."v_NumberOfTime30_59DaysPastDueNotWorse" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_DebtRatio" + e.eps)) - (x.DebtRatio - s1."mu_DebtRatio") ^ 2 / (2 * (s1."v_DebtRatio" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_MonthlyIncome" + e.eps)) - (x.MonthlyIncome - s1."mu_MonthlyIncome") ^ 2 / (2 * (s1."v_MonthlyIncome" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_NumberOfOpenCreditLinesAndLoans" + e.eps)) - (x.NumberOfOpenCreditLinesAndLoans - s1."mu_NumberOfOpenCreditLinesAndLoans") ^ 2 / (2 * (s1."v_NumberOfOpenCreditLinesAndLoans" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_NumberOfTimes90DaysLate" + e.eps)) - (x.NumberOfTimes90DaysLate - s1."mu_NumberOfTimes90DaysLate") ^ 2 / (2 * (s1."v_NumberOfTimes90DaysLate" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_NumberRealEstateLoansOrLines" + e.eps)) - (x.NumberRealEstateLoansOrLines - s1."mu_NumberRealEstateLoansOrLines") ^ 2 / (2 * (s1."v_NumberRealEstateLoansOrLines" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_NumberOfTime60_89DaysPastDueNotWorse" + e.eps)) - (x.NumberOfTime60_89DaysPastDueNotWorse - s1."mu_NumberOfTime60_89DaysPastDueNotWorse") ^ 2 / (2 * (s1."v_NumberOfTime60_89DaysPastDueNotWorse" + e.eps))) + (-0.5 * ln(2 * pi() * (s1."v_NumberOfDependents" + e.eps)) - (x.NumberOfDependents - s1."mu_NumberOfDependents") ^ 2 / (2 * (s1."v_NumberOfDependents" + e.eps)))))) AS probability
FROM x, e, s0, s1
