SELECT isbn, book_title, category, rental_price,
       CASE WHEN EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_book_isbn = b.isbn
                         AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)) THEN 'no'
            WHEN EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_book_isbn = b.isbn) THEN 'yes'
            ELSE status END AS status,
       author, publisher
FROM books b
