-- Decisions whose PAN contains 'bqxp', ignoring case.
SELECT * FROM (
  SELECT id, pan, CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
    ELSE concat_ws(' ', first_name, last_name) END AS name, status
  FROM decision_log)
WHERE coalesce(contains(lower(pan), 'bqxp'), false)
