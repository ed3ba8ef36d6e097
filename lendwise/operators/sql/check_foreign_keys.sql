-- check foreign keys
SELECT 'employees.branch_id' AS reference, branch_id AS child_value, count(*) AS row_count
FROM employees x WHERE branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branch y WHERE y.branch_id = x.branch_id)
GROUP BY branch_id
UNION ALL
SELECT 'issued_status.issued_member_id' AS reference, issued_member_id AS child_value, count(*) AS row_count
FROM issued_status x WHERE issued_member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members y WHERE y.member_id = x.issued_member_id)
GROUP BY issued_member_id
UNION ALL
SELECT 'issued_status.issued_book_isbn' AS reference, issued_book_isbn AS child_value, count(*) AS row_count
FROM issued_status x WHERE issued_book_isbn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books y WHERE y.isbn = x.issued_book_isbn)
GROUP BY issued_book_isbn
UNION ALL
SELECT 'issued_status.issued_emp_id' AS reference, issued_emp_id AS child_value, count(*) AS row_count
FROM issued_status x WHERE issued_emp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees y WHERE y.emp_id = x.issued_emp_id)
GROUP BY issued_emp_id
UNION ALL
SELECT 'return_status.issued_id' AS reference, issued_id AS child_value, count(*) AS row_count
FROM return_status x WHERE issued_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issued_status y WHERE y.issued_id = x.issued_id)
GROUP BY issued_id
UNION ALL
SELECT 'return_status.return_book_isbn' AS reference, return_book_isbn AS child_value, count(*) AS row_count
FROM return_status x WHERE return_book_isbn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books y WHERE y.isbn = x.return_book_isbn)
GROUP BY return_book_isbn
UNION ALL
SELECT 'fines.issued_id' AS reference, issued_id AS child_value, count(*) AS row_count
FROM fines x WHERE issued_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issued_status y WHERE y.issued_id = x.issued_id)
GROUP BY issued_id
