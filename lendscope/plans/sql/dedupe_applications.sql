-- One row per application id, every column as delivered.
WITH apps AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at) = 1) SELECT * FROM apps
