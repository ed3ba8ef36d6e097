-- insert new books
WITH bad AS (
  SELECT count(*) AS n FROM book_arrivals a
  WHERE a.isbn IS NULL
     OR EXISTS (SELECT 1 FROM books b WHERE b.isbn = a.isbn)
     OR (SELECT count(*) FROM book_arrivals x WHERE x.isbn = a.isbn) > 1
     OR length(rtrim(a.isbn, ' ')) > 30 OR length(rtrim(a.book_title, ' ')) > 60
     OR length(rtrim(a.category, ' ')) > 30 OR length(rtrim(a.status, ' ')) > 3
     OR length(rtrim(a.author, ' ')) > 60 OR length(rtrim(a.publisher, ' ')) > 60
)
SELECT isbn, book_title, category, rental_price, status, author, publisher FROM books
UNION ALL
SELECT isbn, book_title, category, rental_price, status, author, publisher FROM book_arrivals WHERE (SELECT n FROM bad) = 0
