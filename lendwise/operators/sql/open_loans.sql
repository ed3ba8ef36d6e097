-- open loans
SELECT issued_id, issued_member_id, issued_book_isbn, issued_emp_id, issued_date,
       CAST(DATE '2024-07-01' - issued_date AS INTEGER) AS days_open
FROM issued_status i
WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
