-- publisher income
SELECT b.publisher, sum(b.rental_price) AS total_income, count(*) AS loans
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
GROUP BY b.publisher
