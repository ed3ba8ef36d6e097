-- employee rank in branch
WITH loans AS (
  SELECT e.branch_id, e.emp_id,
         (SELECT count(*) FROM issued_status i WHERE i.issued_emp_id = e.emp_id) AS loans
  FROM employees e WHERE e.branch_id IS NOT NULL
)
SELECT branch_id, emp_id, loans, CAST(rank() OVER (PARTITION BY branch_id ORDER BY loans DESC) AS INTEGER) AS rank
FROM loans
