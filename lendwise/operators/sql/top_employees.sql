-- top employees
SELECT e.emp_id, count(*) AS books_issued, sum(b.rental_price) AS total_revenue
FROM employees e
JOIN issued_status i ON i.issued_emp_id = e.emp_id
JOIN books b ON b.isbn = i.issued_book_isbn
GROUP BY e.emp_id
HAVING count(*) >= 2
ORDER BY total_revenue DESC NULLS FIRST, e.emp_id
LIMIT 3
