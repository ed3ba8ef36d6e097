-- run analysis reports: rows returned by each step
SELECT 'books_in_category' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT * FROM books WHERE category = 'History'
) AS books_in_category_rows
UNION ALL
SELECT 'income_by_category' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT b.category, sum(b.rental_price) AS total_income, count(*) AS books_quantity
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
GROUP BY b.category
ORDER BY total_income DESC NULLS FIRST
) AS income_by_category_rows
UNION ALL
SELECT 'members_registered' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT * FROM members
WHERE reg_date BETWEEN DATE '2021-06-01' AND DATE '2021-06-01' + 180
ORDER BY reg_date
) AS members_registered_rows
UNION ALL
SELECT 'employee_managers' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT e.emp_id, e.emp_name, b.manager_id, m.emp_name AS manager_name
FROM employees e
JOIN branch b ON e.branch_id = b.branch_id
JOIN employees m ON m.emp_id = b.manager_id
) AS employee_managers_rows
UNION ALL
SELECT 'expensive_books' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT * FROM books WHERE rental_price > 5.5
) AS expensive_books_rows
UNION ALL
SELECT 'unreturned_books' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT DISTINCT b.isbn, b.book_title, b.author, b.category
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
) AS unreturned_books_rows
UNION ALL
SELECT 'overdue_loans' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT m.member_id, m.member_name, b.book_title, i.issued_date,
       strftime(i.issued_date + 30, '%Y-%m-%d') AS due_date,
       CAST(DATE '2024-07-01' - (i.issued_date + 30) AS INTEGER) AS days_past_due
FROM issued_status i
JOIN members m ON m.member_id = i.issued_member_id
JOIN books b ON b.isbn = i.issued_book_isbn
WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
  AND DATE '2024-07-01' - (i.issued_date + 30) > 30
) AS overdue_loans_rows
UNION ALL
SELECT 'apply_late_fines' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
WITH open_first AS (
  SELECT issued_id, min(issued_date) AS d FROM issued_status i
  WHERE issued_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
  GROUP BY issued_id
), due AS (
  SELECT issued_id, DATE '2024-07-01' - (d + 30) AS days_late FROM open_first
  WHERE DATE '2024-07-01' - (d + 30) > 30
    AND NOT EXISTS (SELECT 1 FROM fines f WHERE f.issued_id = open_first.issued_id)
)
SELECT fine_id, issued_id, fine_date, fine_amount, is_paid FROM fines
UNION ALL
SELECT (SELECT coalesce(max(fine_id), 0) FROM fines) + row_number() OVER (ORDER BY issued_id),
       issued_id, DATE '2024-07-01', CAST(days_late * 1.00 AS DECIMAL(6,2)), true
FROM due
) AS apply_late_fines_rows
UNION ALL
SELECT 'branch_performance' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
WITH pairs AS (
  SELECT br.branch_id, i.issued_id, b.rental_price
  FROM issued_status i
  JOIN employees e ON e.emp_id = i.issued_emp_id
  JOIN branch br ON br.branch_id = e.branch_id
  JOIN books b ON b.isbn = i.issued_book_isbn
), flagged AS (
  SELECT p.branch_id, p.rental_price, r.issued_id IS NOT NULL AS returned
  FROM pairs p LEFT JOIN return_status r ON r.issued_id = p.issued_id
)
SELECT branch_id,
       CAST(count(*) AS BIGINT) AS books_issued,
       CAST(count(*) FILTER (WHERE returned) AS BIGINT) AS books_returned,
       CAST(count(*) FILTER (WHERE NOT returned) AS BIGINT) AS books_not_returned,
       sum(rental_price) FILTER (WHERE returned) AS revenue
FROM flagged GROUP BY branch_id ORDER BY branch_id
) AS branch_performance_rows
UNION ALL
SELECT 'active_members' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT * FROM members
WHERE member_id IN (SELECT issued_member_id FROM issued_status
                    WHERE issued_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-21')
) AS active_members_rows
UNION ALL
SELECT 'top_employees' AS step, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT e.emp_id, count(*) AS books_issued, sum(b.rental_price) AS total_revenue
FROM employees e
JOIN issued_status i ON i.issued_emp_id = e.emp_id
JOIN books b ON b.isbn = i.issued_book_isbn
GROUP BY e.emp_id
HAVING count(*) >= 2
ORDER BY total_revenue DESC NULLS FIRST, e.emp_id
LIMIT 3
) AS top_employees_rows
UNION ALL
SELECT 'issue_books' AS step, CAST(count(*) AS BIGINT) AS rows FROM checkout_requests
