-- Stored decisions per status and overall.
SELECT count(*) FILTER (WHERE status = 'Credit Worthy') AS credit_worthy_count,
  count(*) FILTER (WHERE status = 'Defaulted') AS defaulted_count,
  count(*) FILTER (WHERE status = 'Upcoming Default') AS upcoming_defaults_count,
  count(*) AS overall_count
FROM decision_log
