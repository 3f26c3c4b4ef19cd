-- Age in whole years at the run date from the d-m-yyyy birth date text.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1)
SELECT application_id, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND TRY_CAST(split_part(date_of_birth, '-', 3) AS INTEGER) >= 1 THEN CAST(trunc(date_diff('day', CAST(try_strptime(split_part(date_of_birth, '-', 3) || '-' || lpad(split_part(date_of_birth, '-', 2), 2, '0') || '-' || lpad(split_part(date_of_birth, '-', 1), 2, '0'), '%Y-%m-%d') AS DATE), DATE '2026-07-01') / 365.0) AS INTEGER) END AS age FROM apps
