-- busy employees
SELECT issued_emp_id, count(*) AS books_amount
FROM issued_status GROUP BY issued_emp_id HAVING count(*) > 1
