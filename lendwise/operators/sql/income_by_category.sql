-- income by category
SELECT b.category, sum(b.rental_price) AS total_income, count(*) AS books_quantity
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
GROUP BY b.category
ORDER BY total_income DESC NULLS FIRST
