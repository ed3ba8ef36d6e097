-- copies needed: loans out on each day on which a loan began
WITH clean AS (
  SELECT issued_id, any_value(issued_date) AS issued_date, any_value(issued_book_isbn) AS isbn
  FROM (SELECT DISTINCT * FROM issued_status) GROUP BY issued_id HAVING count(*) = 1
), spans AS (
  SELECT c.issued_id, c.isbn, c.issued_date, count(r.issued_id) AS returns,
         min(r.return_date) FILTER (WHERE r.return_date >= c.issued_date) AS until
  FROM clean c LEFT JOIN return_status r ON r.issued_id = c.issued_id
  WHERE c.issued_date IS NOT NULL AND c.isbn IS NOT NULL GROUP BY ALL
), outside AS (
  SELECT isbn, issued_date, coalesce(until, DATE '9999-01-01') AS until FROM spans WHERE returns = 0 OR until IS NOT NULL
), days AS (
  SELECT d.isbn, d.issued_date AS day, count(*) AS copies
  FROM (SELECT DISTINCT isbn, issued_date FROM outside) d
  JOIN outside o ON o.isbn = d.isbn AND d.issued_date BETWEEN o.issued_date AND o.until GROUP BY ALL
)
SELECT isbn, max(copies) AS copies, arg_max(day, (copies, -epoch(day))) AS peak_day,
       (SELECT count(*) FROM outside o WHERE o.isbn = days.isbn) AS loans
FROM days GROUP BY isbn
