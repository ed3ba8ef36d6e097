-- expensive books
SELECT * FROM books WHERE rental_price > 5.5
