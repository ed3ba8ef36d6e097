-- upsert books
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY isbn
                               ORDER BY received_at DESC, book_title DESC NULLS LAST, author DESC NULLS LAST) AS rn
  FROM book_arrivals WHERE isbn IS NOT NULL
)
SELECT isbn, book_title, category, rental_price, status, author, publisher FROM books b WHERE NOT EXISTS (SELECT 1 FROM ranked r WHERE r.isbn = b.isbn)
UNION ALL
SELECT isbn, book_title, category, rental_price, status, author, publisher FROM ranked WHERE rn = 1
