-- Intent stage: no working checks, every signal false.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1)
SELECT application_id, false AS transaction_location_check_flag, false AS fraudulent_transactions_flag,
  false AS wilful_defaulter_flag, false AS lawsuits_flag, false AS balance_enquiries_exceeds,
  false AS overall_intent_elimination_success
FROM apps
