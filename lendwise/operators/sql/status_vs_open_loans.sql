-- status vs open loans
WITH counted AS (
  SELECT b.isbn, b.status,
         (SELECT count(*) FROM issued_status i
          WHERE i.issued_book_isbn = b.isbn
            AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)) AS open_loans
  FROM books b WHERE b.status IN ('yes', 'no')
)
SELECT isbn, status, open_loans,
       CASE WHEN status = 'yes' THEN 'lent_but_yes' ELSE 'not_lent_but_no' END AS issue
FROM counted
WHERE (status = 'yes' AND open_loans > 0) OR (status = 'no' AND open_loans = 0)
