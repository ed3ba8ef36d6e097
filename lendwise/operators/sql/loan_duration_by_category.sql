-- loan duration by category
WITH pairs AS (
  SELECT b.category, r.return_date - i.issued_date AS days_out
  FROM issued_status i
  JOIN return_status r ON r.issued_id = i.issued_id
  JOIN books b ON b.isbn = i.issued_book_isbn
  WHERE i.issued_date IS NOT NULL AND r.return_date IS NOT NULL
)
SELECT category, count(*) AS returns, avg(days_out) AS avg_days, CAST(max(days_out) AS INTEGER) AS max_days
FROM pairs WHERE days_out >= 0 GROUP BY category
