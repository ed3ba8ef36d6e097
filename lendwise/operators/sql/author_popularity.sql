-- author popularity
SELECT b.author, count(*) AS loans, count(DISTINCT i.issued_member_id) AS borrowers
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
GROUP BY b.author
