-- unpaid fines by member
WITH owners AS (
  SELECT DISTINCT issued_id, issued_member_id FROM issued_status WHERE issued_member_id IS NOT NULL
)
SELECT o.issued_member_id AS member_id, count(*) AS unpaid_fines,
       CAST(sum(f.fine_amount) AS DECIMAL(16,2)) AS unpaid_amount
FROM fines f JOIN owners o ON o.issued_id = f.issued_id
WHERE f.is_paid = false
GROUP BY 1
