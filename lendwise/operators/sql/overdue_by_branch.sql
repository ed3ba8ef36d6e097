-- overdue by branch
SELECT e.branch_id, count(*) AS overdue_loans,
       CAST(max(DATE '2024-07-01' - (i.issued_date + 30)) AS INTEGER) AS max_days_past_due
FROM issued_status i LEFT JOIN employees e ON e.emp_id = i.issued_emp_id
WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
  AND i.issued_date IS NOT NULL
  AND DATE '2024-07-01' - (i.issued_date + 30) > 30
GROUP BY e.branch_id
