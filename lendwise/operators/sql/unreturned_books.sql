-- unreturned books
SELECT DISTINCT b.isbn, b.book_title, b.author, b.category
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
