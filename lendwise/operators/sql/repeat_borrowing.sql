-- repeat borrowing
SELECT issued_member_id, issued_book_isbn, count(*) AS loans,
       min(issued_date) AS first_date, max(issued_date) AS last_date
FROM issued_status
WHERE issued_member_id IS NOT NULL AND issued_book_isbn IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
