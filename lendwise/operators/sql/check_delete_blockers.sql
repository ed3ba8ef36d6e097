-- check delete blockers
WITH wanted AS (
  SELECT DISTINCT c.issued_id FROM loan_cancellations c
  WHERE EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_id = c.issued_id)
)
SELECT w.issued_id,
       (SELECT count(*) FROM return_status r WHERE r.issued_id = w.issued_id) AS return_rows,
       (SELECT count(*) FROM fines f WHERE f.issued_id = w.issued_id) AS fine_rows
FROM wanted w
WHERE EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = w.issued_id)
