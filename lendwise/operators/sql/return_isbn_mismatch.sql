-- return isbn mismatch
SELECT r.return_id, r.issued_id, r.return_book_isbn, i.issued_book_isbn
FROM return_status r JOIN issued_status i ON r.issued_id = i.issued_id
WHERE r.return_book_isbn IS NOT NULL AND i.issued_book_isbn IS NOT NULL
  AND r.return_book_isbn <> i.issued_book_isbn
