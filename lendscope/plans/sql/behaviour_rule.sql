-- Behaviour stage for applications with a non-zero months-since-delinquency.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1),
b AS (SELECT *, (existing_loan_flag IS NULL OR existing_loans_count IS NULL) AS broken FROM apps
      WHERE months_since_last_delinquency IS NOT NULL AND months_since_last_delinquency <> 0)
SELECT application_id,
  false AS monthly_matm_transactions_flag, false AS monthly_cash_withdrawal_flag,
  CASE WHEN broken THEN false ELSE existing_loans_count >= 1 END AS debt_flag,
  CASE WHEN broken THEN false ELSE months_since_last_delinquency >= 5 END AS delinquency_flag,
  CASE WHEN broken THEN false ELSE existing_loan_flag END AS existing_loans_flag,
  CASE WHEN broken THEN false ELSE existing_loan_flag END AS existing_trade_lines_flag,
  CASE WHEN broken THEN false ELSE NOT (months_since_last_delinquency >= 5) END AS overall_behavioural_check_success
FROM b
