-- Grade from existing loans.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1)
SELECT application_id,
  CASE WHEN coalesce(existing_loans_count = 0, false) THEN 'A'
       WHEN coalesce(existing_loans_count = 1 AND existing_loans_amount >= 90000, false) THEN 'B'
       WHEN coalesce(existing_loans_count >= 2 AND existing_loans_amount >= 350000, false) THEN 'C'
       ELSE 'D' END AS grade
FROM apps
