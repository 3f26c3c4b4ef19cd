-- Recovery rate and loss given default as the served formula writes them.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1),
lgd AS (
  SELECT application_id,
         (loan_tenure IS NULL OR interest_rate IS NULL OR employment_length IS NULL
          OR monthly_loan_installment_amount IS NULL OR existing_loans_amount IS NULL) AS missing,
         monthly_loan_installment_amount * loan_tenure AS expected,
         existing_loans_amount / nullif(monthly_loan_installment_amount * loan_tenure, 0) * 100 AS rate
  FROM apps),
lgd_out AS (
  SELECT application_id,
         CASE WHEN missing THEN 0.0 WHEN expected = 0 THEN NULL WHEN rate = 0 THEN 0.0 ELSE (round_even(CAST(rate AS DOUBLE) * 100, 0) / 100) END
           AS loss_given_default_recovery_rate,
         CASE WHEN missing THEN 0.0 WHEN expected = 0 THEN NULL WHEN rate = 0 THEN 0.0 ELSE 1 - rate END
           AS loss_given_default,
         (missing OR expected = 0) AS fell_back
  FROM lgd)
SELECT application_id, loss_given_default_recovery_rate, loss_given_default, fell_back FROM lgd_out
