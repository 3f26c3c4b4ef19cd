WITH apps AS (
    SELECT DISTINCT application_id, submitted_at, nullif(upper(trim(pan, E' \t\n\r\f\v')), '') AS who, loan_amount_required
    FROM loan_applications
)
SELECT a.application_id,
       count(b.application_id) AS earlier_applications,
       count(b.application_id) FILTER (WHERE b.submitted_at >= a.submitted_at - INTERVAL 4320 HOUR) AS enquiries_180d,
       coalesce(sum(b.loan_amount_required) FILTER (WHERE b.submitted_at >= a.submitted_at - INTERVAL 4320 HOUR), 0)::DOUBLE AS requested_180d
FROM apps a
LEFT JOIN apps b ON b.who = a.who AND b.submitted_at < a.submitted_at
GROUP BY a.application_id
