-- loans by employee
SELECT issued_book_isbn, issued_book_name FROM issued_status WHERE issued_emp_id = 'E13'
