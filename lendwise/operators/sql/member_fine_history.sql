-- member fine history: fines and amounts by payment state per member and month of fine_date
WITH owners AS (
  SELECT DISTINCT issued_id, issued_member_id FROM issued_status WHERE issued_member_id IS NOT NULL
)
SELECT o.issued_member_id AS member_id, strftime(f.fine_date, '%Y-%m') AS fine_month, count(*) AS fines,
       CAST(coalesce(sum(f.fine_amount), 0) AS DECIMAL(16,2)) AS total_amount,
       CAST(coalesce(sum(f.fine_amount) FILTER (WHERE f.is_paid), 0) AS DECIMAL(16,2)) AS paid_amount,
       CAST(coalesce(sum(f.fine_amount) FILTER (WHERE NOT f.is_paid), 0) AS DECIMAL(16,2)) AS unpaid_amount
FROM fines f JOIN owners o ON o.issued_id = f.issued_id
WHERE f.fine_date IS NOT NULL
GROUP BY 1, 2
