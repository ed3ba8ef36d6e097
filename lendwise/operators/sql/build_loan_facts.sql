WITH versions AS (SELECT DISTINCT * FROM issued_status),
loans AS (SELECT * FROM versions WHERE issued_id NOT IN (
              SELECT issued_id FROM versions WHERE issued_id IS NOT NULL GROUP BY issued_id HAVING count(*) > 1)),
book AS (SELECT isbn,
                CASE WHEN count(category) = count(*) AND count(DISTINCT category) = 1 THEN min(category) END AS category,
                CASE WHEN count(rental_price) = count(*) AND count(DISTINCT rental_price) = 1 THEN min(rental_price) END AS rental_price
         FROM books GROUP BY isbn)
SELECT issued_id, issued_date, issued_member_id, issued_book_isbn, issued_emp_id,
       (SELECT min(branch_id) FROM employees e WHERE e.emp_id = l.issued_emp_id) AS branch_id, category, rental_price,
       NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id) AS is_open,
       (SELECT min(return_date) FROM return_status r WHERE r.issued_id = l.issued_id) AS return_date,
       (SELECT count(*) FROM fines f WHERE f.issued_id = l.issued_id) AS fines,
       CAST(coalesce((SELECT sum(fine_amount) FROM fines f WHERE f.issued_id = l.issued_id), 0) AS decimal(16,2)) AS fine_amount
FROM loans l LEFT JOIN book ON isbn = issued_book_isbn
