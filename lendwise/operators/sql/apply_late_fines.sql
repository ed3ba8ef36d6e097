-- apply late fines
WITH open_first AS (
  SELECT issued_id, min(issued_date) AS d FROM issued_status i
  WHERE issued_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
  GROUP BY issued_id
), due AS (
  SELECT issued_id, DATE '2024-07-01' - (d + 30) AS days_late FROM open_first
  WHERE DATE '2024-07-01' - (d + 30) > 30
    AND NOT EXISTS (SELECT 1 FROM fines f WHERE f.issued_id = open_first.issued_id)
)
SELECT fine_id, issued_id, fine_date, fine_amount, is_paid FROM fines
UNION ALL
SELECT (SELECT coalesce(max(fine_id), 0) FROM fines) + row_number() OVER (ORDER BY issued_id),
       issued_id, DATE '2024-07-01', CAST(days_late * 1.00 AS DECIMAL(6,2)), true
FROM due
