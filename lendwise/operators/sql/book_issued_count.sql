-- book issued count
SELECT b.isbn, b.book_title, count(i.issued_id) AS book_count
FROM books b JOIN issued_status i ON b.isbn = i.issued_book_isbn
GROUP BY b.isbn, b.book_title
ORDER BY book_count DESC
