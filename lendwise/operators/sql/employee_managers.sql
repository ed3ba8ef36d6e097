-- employee managers
SELECT e.emp_id, e.emp_name, b.manager_id, m.emp_name AS manager_name
FROM employees e
JOIN branch b ON e.branch_id = b.branch_id
JOIN employees m ON m.emp_id = b.manager_id
