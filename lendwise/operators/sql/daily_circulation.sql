-- daily circulation
WITH loans AS (
  SELECT i.issued_id, i.issued_date, e.branch_id
  FROM issued_status i LEFT JOIN employees e ON e.emp_id = i.issued_emp_id
), issued_per_day AS (
  SELECT branch_id, issued_date AS day, count(*) AS n FROM loans
  WHERE issued_date IS NOT NULL GROUP BY ALL
), returned_per_day AS (
  SELECT l.branch_id, r.return_date AS day, count(*) AS n
  FROM return_status r LEFT JOIN loans l ON l.issued_id = r.issued_id
  WHERE r.return_date IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.branch_id, b.branch_id) AS branch_id, coalesce(a.day, b.day) AS day,
       CAST(coalesce(a.n, 0) AS BIGINT) AS loans_issued, CAST(coalesce(b.n, 0) AS BIGINT) AS returns
FROM issued_per_day a FULL JOIN returned_per_day b
  ON a.branch_id IS NOT DISTINCT FROM b.branch_id AND a.day = b.day
