-- load library tables
WITH branch_conflicts AS (SELECT branch_id FROM (SELECT DISTINCT * FROM branch) GROUP BY branch_id HAVING count(*) > 1),
employees_conflicts AS (SELECT emp_id FROM (SELECT DISTINCT * FROM employees) GROUP BY emp_id HAVING count(*) > 1),
books_conflicts AS (SELECT isbn FROM (SELECT DISTINCT * FROM books) GROUP BY isbn HAVING count(*) > 1),
members_conflicts AS (SELECT member_id FROM (SELECT DISTINCT * FROM members) GROUP BY member_id HAVING count(*) > 1),
issued_status_conflicts AS (SELECT issued_id FROM (SELECT DISTINCT * FROM issued_status) GROUP BY issued_id HAVING count(*) > 1),
return_status_conflicts AS (SELECT return_id FROM (SELECT DISTINCT * FROM return_status) GROUP BY return_id HAVING count(*) > 1),
fines_conflicts AS (SELECT fine_id FROM (SELECT DISTINCT * FROM fines) GROUP BY fine_id HAVING count(*) > 1)
SELECT 'branch' AS table_name, (SELECT count(*) FROM branch) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (d.branch_id IS NULL
        OR EXISTS (SELECT 1 FROM branch_conflicts c WHERE c.branch_id = d.branch_id)
        OR coalesce(length(rtrim(d.branch_id, ' ')) > 15, false)
        OR coalesce(length(rtrim(d.manager_id, ' ')) > 15, false)
        OR coalesce(length(rtrim(d.branch_address, ' ')) > 30, false)
        OR coalesce(length(rtrim(d.contact_no, ' ')) > 30, false)) AS bad
      FROM (SELECT DISTINCT * FROM branch) d)
UNION ALL
SELECT 'employees' AS table_name, (SELECT count(*) FROM employees) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (d.emp_id IS NULL
        OR EXISTS (SELECT 1 FROM employees_conflicts c WHERE c.emp_id = d.emp_id)
        OR coalesce(length(rtrim(d.emp_id, ' ')) > 15, false)
        OR coalesce(length(rtrim(d.emp_name, ' ')) > 30, false)
        OR coalesce(length(rtrim(d.position, ' ')) > 30, false)
        OR coalesce(length(rtrim(d.branch_id, ' ')) > 15, false)) AS bad
      FROM (SELECT DISTINCT * FROM employees) d)
UNION ALL
SELECT 'books' AS table_name, (SELECT count(*) FROM books) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (d.isbn IS NULL
        OR EXISTS (SELECT 1 FROM books_conflicts c WHERE c.isbn = d.isbn)
        OR coalesce(length(rtrim(d.isbn, ' ')) > 30, false)
        OR coalesce(length(rtrim(d.book_title, ' ')) > 60, false)
        OR coalesce(length(rtrim(d.category, ' ')) > 30, false)
        OR coalesce(length(rtrim(d.status, ' ')) > 3, false)
        OR coalesce(length(rtrim(d.author, ' ')) > 60, false)
        OR coalesce(length(rtrim(d.publisher, ' ')) > 60, false)) AS bad
      FROM (SELECT DISTINCT * FROM books) d)
UNION ALL
SELECT 'members' AS table_name, (SELECT count(*) FROM members) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (d.member_id IS NULL
        OR EXISTS (SELECT 1 FROM members_conflicts c WHERE c.member_id = d.member_id)
        OR coalesce(length(rtrim(d.member_id, ' ')) > 15, false)
        OR coalesce(length(rtrim(d.member_name, ' ')) > 60, false)
        OR coalesce(length(rtrim(d.member_address, ' ')) > 60, false)) AS bad
      FROM (SELECT DISTINCT * FROM members) d)
UNION ALL
SELECT 'issued_status' AS table_name, (SELECT count(*) FROM issued_status) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (d.issued_id IS NULL
        OR EXISTS (SELECT 1 FROM issued_status_conflicts c WHERE c.issued_id = d.issued_id)
        OR coalesce(length(rtrim(d.issued_id, ' ')) > 15, false)
        OR coalesce(length(rtrim(d.issued_member_id, ' ')) > 15, false)
        OR coalesce(length(rtrim(d.issued_book_name, ' ')) > 60, false)
        OR coalesce(length(rtrim(d.issued_book_isbn, ' ')) > 30, false)
        OR coalesce(length(rtrim(d.issued_emp_id, ' ')) > 15, false)) AS bad
      FROM (SELECT DISTINCT * FROM issued_status) d)
UNION ALL
SELECT 'return_status' AS table_name, (SELECT count(*) FROM return_status) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (d.return_id IS NULL
        OR EXISTS (SELECT 1 FROM return_status_conflicts c WHERE c.return_id = d.return_id)
        OR coalesce(length(rtrim(d.return_id, ' ')) > 15, false)
        OR coalesce(length(rtrim(d.issued_id, ' ')) > 15, false)
        OR coalesce(length(rtrim(d.return_book_name, ' ')) > 60, false)
        OR coalesce(length(rtrim(d.return_book_isbn, ' ')) > 30, false)) AS bad
      FROM (SELECT DISTINCT * FROM return_status) d)
UNION ALL
SELECT 'fines' AS table_name, (SELECT count(*) FROM fines) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (d.fine_id IS NULL
        OR EXISTS (SELECT 1 FROM fines_conflicts c WHERE c.fine_id = d.fine_id)
        OR coalesce(length(rtrim(d.issued_id, ' ')) > 15, false)
        OR d.issued_id IS NULL
        OR d.fine_date IS NULL
        OR d.fine_amount IS NULL) AS bad
      FROM (SELECT DISTINCT * FROM fines) d)
