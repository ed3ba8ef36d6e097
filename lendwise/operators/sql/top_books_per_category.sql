-- top books per category
WITH per_book AS (
  SELECT b.category, b.isbn, count(*) AS loans
  FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
  GROUP BY 1, 2
), ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY loans DESC, isbn) AS INTEGER) AS rank,
         isbn, loans
  FROM per_book
)
SELECT * FROM ranked WHERE rank <= 5
