-- branch performance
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
