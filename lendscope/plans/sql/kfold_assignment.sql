-- Three contiguous folds in row_id order; the first n mod 3 folds hold one extra row.
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS rn, count(*) OVER () AS n FROM credit_history)
SELECT row_id, CAST(CASE WHEN rn <= n // 3 + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END THEN 0
  WHEN rn <= 2 * (n // 3) + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END + CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END THEN 1
  ELSE 2 END AS INTEGER) AS fold
FROM r
