-- employee branch details: every employee with branch address, contact and manager name
SELECT e.emp_id, e.emp_name, e.position, e.branch_id, b.branch_address, b.contact_no, b.manager_id,
       m.emp_name AS manager_name
FROM employees e
LEFT JOIN branch b ON b.branch_id = e.branch_id
LEFT JOIN employees m ON m.emp_id = b.manager_id
