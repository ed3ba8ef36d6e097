-- monthly income by branch
SELECT e.branch_id, strftime(i.issued_date, '%Y-%m') AS month,
       count(*) AS loans, sum(b.rental_price) AS income
FROM issued_status i
JOIN employees e ON e.emp_id = i.issued_emp_id
JOIN books b ON b.isbn = i.issued_book_isbn
WHERE i.issued_date IS NOT NULL
GROUP BY 1, 2
