-- check loan title mismatch
SELECT i.issued_id, i.issued_book_isbn, i.issued_book_name, b.book_title
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
WHERE i.issued_book_name IS NOT NULL AND i.issued_book_name IS DISTINCT FROM b.book_title
