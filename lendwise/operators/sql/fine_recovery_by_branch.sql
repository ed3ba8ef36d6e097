-- fine recovery by branch: fines and paid amounts per branch of the issuing employee
WITH loan_branch AS (
  SELECT DISTINCT i.issued_id, e.branch_id
  FROM issued_status i LEFT JOIN employees e ON e.emp_id = i.issued_emp_id
)
SELECT lb.branch_id, count(*) AS fines,
       CAST(coalesce(sum(f.fine_amount), 0) AS DECIMAL(16,2)) AS total_amount,
       CAST(coalesce(sum(f.fine_amount) FILTER (WHERE f.is_paid), 0) AS DECIMAL(16,2)) AS paid_amount,
       CASE WHEN coalesce(sum(f.fine_amount), 0) <> 0
            THEN CAST(coalesce(sum(f.fine_amount) FILTER (WHERE f.is_paid), 0) AS DOUBLE) / CAST(sum(f.fine_amount) AS DOUBLE)
       END AS paid_share
FROM fines f JOIN loan_branch lb ON lb.issued_id = f.issued_id
GROUP BY lb.branch_id
