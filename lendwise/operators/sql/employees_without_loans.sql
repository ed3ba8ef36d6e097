-- employees without loans
SELECT * FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_emp_id = e.emp_id)
