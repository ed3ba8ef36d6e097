-- books never lent
SELECT * FROM books b
WHERE NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_book_isbn = b.isbn)
