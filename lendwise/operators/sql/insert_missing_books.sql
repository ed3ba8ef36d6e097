-- insert missing books
WITH fresh AS (
  SELECT * FROM book_arrivals a
  WHERE a.isbn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books b WHERE b.isbn = a.isbn)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY isbn
                               ORDER BY received_at, book_title NULLS LAST, author NULLS LAST) AS rn
  FROM fresh
)
SELECT isbn, book_title, category, rental_price, status, author, publisher FROM books
UNION ALL
SELECT isbn, book_title, category, rental_price, status, author, publisher FROM ranked WHERE rn = 1
