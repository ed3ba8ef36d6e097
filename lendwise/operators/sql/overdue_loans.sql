-- overdue loans
SELECT m.member_id, m.member_name, b.book_title, i.issued_date,
       strftime(i.issued_date + 30, '%Y-%m-%d') AS due_date,
       CAST(DATE '2024-07-01' - (i.issued_date + 30) AS INTEGER) AS days_past_due
FROM issued_status i
JOIN members m ON m.member_id = i.issued_member_id
JOIN books b ON b.isbn = i.issued_book_isbn
WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
  AND DATE '2024-07-01' - (i.issued_date + 30) > 30
