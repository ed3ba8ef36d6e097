-- profile tables
SELECT 'branch' AS table_name, 'branch_id' AS column_name, count(*) AS rows, count(*) - count(branch_id) AS nulls, count(DISTINCT branch_id) AS distinct_values FROM branch
UNION ALL
SELECT 'branch' AS table_name, 'manager_id' AS column_name, count(*) AS rows, count(*) - count(manager_id) AS nulls, count(DISTINCT manager_id) AS distinct_values FROM branch
UNION ALL
SELECT 'branch' AS table_name, 'branch_address' AS column_name, count(*) AS rows, count(*) - count(branch_address) AS nulls, count(DISTINCT branch_address) AS distinct_values FROM branch
UNION ALL
SELECT 'branch' AS table_name, 'contact_no' AS column_name, count(*) AS rows, count(*) - count(contact_no) AS nulls, count(DISTINCT contact_no) AS distinct_values FROM branch
UNION ALL
SELECT 'employees' AS table_name, 'emp_id' AS column_name, count(*) AS rows, count(*) - count(emp_id) AS nulls, count(DISTINCT emp_id) AS distinct_values FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'emp_name' AS column_name, count(*) AS rows, count(*) - count(emp_name) AS nulls, count(DISTINCT emp_name) AS distinct_values FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'position' AS column_name, count(*) AS rows, count(*) - count(position) AS nulls, count(DISTINCT position) AS distinct_values FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'salary' AS column_name, count(*) AS rows, count(*) - count(salary) AS nulls, count(DISTINCT salary) AS distinct_values FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'branch_id' AS column_name, count(*) AS rows, count(*) - count(branch_id) AS nulls, count(DISTINCT branch_id) AS distinct_values FROM employees
UNION ALL
SELECT 'books' AS table_name, 'isbn' AS column_name, count(*) AS rows, count(*) - count(isbn) AS nulls, count(DISTINCT isbn) AS distinct_values FROM books
UNION ALL
SELECT 'books' AS table_name, 'book_title' AS column_name, count(*) AS rows, count(*) - count(book_title) AS nulls, count(DISTINCT book_title) AS distinct_values FROM books
UNION ALL
SELECT 'books' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count(category) AS nulls, count(DISTINCT category) AS distinct_values FROM books
UNION ALL
SELECT 'books' AS table_name, 'rental_price' AS column_name, count(*) AS rows, count(*) - count(rental_price) AS nulls, count(DISTINCT rental_price) AS distinct_values FROM books
UNION ALL
SELECT 'books' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values FROM books
UNION ALL
SELECT 'books' AS table_name, 'author' AS column_name, count(*) AS rows, count(*) - count(author) AS nulls, count(DISTINCT author) AS distinct_values FROM books
UNION ALL
SELECT 'books' AS table_name, 'publisher' AS column_name, count(*) AS rows, count(*) - count(publisher) AS nulls, count(DISTINCT publisher) AS distinct_values FROM books
UNION ALL
SELECT 'members' AS table_name, 'member_id' AS column_name, count(*) AS rows, count(*) - count(member_id) AS nulls, count(DISTINCT member_id) AS distinct_values FROM members
UNION ALL
SELECT 'members' AS table_name, 'member_name' AS column_name, count(*) AS rows, count(*) - count(member_name) AS nulls, count(DISTINCT member_name) AS distinct_values FROM members
UNION ALL
SELECT 'members' AS table_name, 'member_address' AS column_name, count(*) AS rows, count(*) - count(member_address) AS nulls, count(DISTINCT member_address) AS distinct_values FROM members
UNION ALL
SELECT 'members' AS table_name, 'reg_date' AS column_name, count(*) AS rows, count(*) - count(reg_date) AS nulls, count(DISTINCT reg_date) AS distinct_values FROM members
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_id' AS column_name, count(*) AS rows, count(*) - count(issued_id) AS nulls, count(DISTINCT issued_id) AS distinct_values FROM issued_status
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_member_id' AS column_name, count(*) AS rows, count(*) - count(issued_member_id) AS nulls, count(DISTINCT issued_member_id) AS distinct_values FROM issued_status
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_book_name' AS column_name, count(*) AS rows, count(*) - count(issued_book_name) AS nulls, count(DISTINCT issued_book_name) AS distinct_values FROM issued_status
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_date' AS column_name, count(*) AS rows, count(*) - count(issued_date) AS nulls, count(DISTINCT issued_date) AS distinct_values FROM issued_status
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_book_isbn' AS column_name, count(*) AS rows, count(*) - count(issued_book_isbn) AS nulls, count(DISTINCT issued_book_isbn) AS distinct_values FROM issued_status
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_emp_id' AS column_name, count(*) AS rows, count(*) - count(issued_emp_id) AS nulls, count(DISTINCT issued_emp_id) AS distinct_values FROM issued_status
UNION ALL
SELECT 'return_status' AS table_name, 'return_id' AS column_name, count(*) AS rows, count(*) - count(return_id) AS nulls, count(DISTINCT return_id) AS distinct_values FROM return_status
UNION ALL
SELECT 'return_status' AS table_name, 'issued_id' AS column_name, count(*) AS rows, count(*) - count(issued_id) AS nulls, count(DISTINCT issued_id) AS distinct_values FROM return_status
UNION ALL
SELECT 'return_status' AS table_name, 'return_book_name' AS column_name, count(*) AS rows, count(*) - count(return_book_name) AS nulls, count(DISTINCT return_book_name) AS distinct_values FROM return_status
UNION ALL
SELECT 'return_status' AS table_name, 'return_date' AS column_name, count(*) AS rows, count(*) - count(return_date) AS nulls, count(DISTINCT return_date) AS distinct_values FROM return_status
UNION ALL
SELECT 'return_status' AS table_name, 'return_book_isbn' AS column_name, count(*) AS rows, count(*) - count(return_book_isbn) AS nulls, count(DISTINCT return_book_isbn) AS distinct_values FROM return_status
UNION ALL
SELECT 'fines' AS table_name, 'fine_id' AS column_name, count(*) AS rows, count(*) - count(fine_id) AS nulls, count(DISTINCT fine_id) AS distinct_values FROM fines
UNION ALL
SELECT 'fines' AS table_name, 'issued_id' AS column_name, count(*) AS rows, count(*) - count(issued_id) AS nulls, count(DISTINCT issued_id) AS distinct_values FROM fines
UNION ALL
SELECT 'fines' AS table_name, 'fine_date' AS column_name, count(*) AS rows, count(*) - count(fine_date) AS nulls, count(DISTINCT fine_date) AS distinct_values FROM fines
UNION ALL
SELECT 'fines' AS table_name, 'fine_amount' AS column_name, count(*) AS rows, count(*) - count(fine_amount) AS nulls, count(DISTINCT fine_amount) AS distinct_values FROM fines
UNION ALL
SELECT 'fines' AS table_name, 'is_paid' AS column_name, count(*) AS rows, count(*) - count(is_paid) AS nulls, count(DISTINCT is_paid) AS distinct_values FROM fines
UNION ALL
SELECT 'checkout_requests' AS table_name, 'request_seq' AS column_name, count(*) AS rows, count(*) - count(request_seq) AS nulls, count(DISTINCT request_seq) AS distinct_values FROM checkout_requests
UNION ALL
SELECT 'checkout_requests' AS table_name, 'requested_at' AS column_name, count(*) AS rows, count(*) - count(requested_at) AS nulls, count(DISTINCT requested_at) AS distinct_values FROM checkout_requests
UNION ALL
SELECT 'checkout_requests' AS table_name, 'issued_id' AS column_name, count(*) AS rows, count(*) - count(issued_id) AS nulls, count(DISTINCT issued_id) AS distinct_values FROM checkout_requests
UNION ALL
SELECT 'checkout_requests' AS table_name, 'member_id' AS column_name, count(*) AS rows, count(*) - count(member_id) AS nulls, count(DISTINCT member_id) AS distinct_values FROM checkout_requests
UNION ALL
SELECT 'checkout_requests' AS table_name, 'isbn' AS column_name, count(*) AS rows, count(*) - count(isbn) AS nulls, count(DISTINCT isbn) AS distinct_values FROM checkout_requests
UNION ALL
SELECT 'checkout_requests' AS table_name, 'emp_id' AS column_name, count(*) AS rows, count(*) - count(emp_id) AS nulls, count(DISTINCT emp_id) AS distinct_values FROM checkout_requests
UNION ALL
SELECT 'member_updates' AS table_name, 'change_id' AS column_name, count(*) AS rows, count(*) - count(change_id) AS nulls, count(DISTINCT change_id) AS distinct_values FROM member_updates
UNION ALL
SELECT 'member_updates' AS table_name, 'member_id' AS column_name, count(*) AS rows, count(*) - count(member_id) AS nulls, count(DISTINCT member_id) AS distinct_values FROM member_updates
UNION ALL
SELECT 'member_updates' AS table_name, 'member_address' AS column_name, count(*) AS rows, count(*) - count(member_address) AS nulls, count(DISTINCT member_address) AS distinct_values FROM member_updates
UNION ALL
SELECT 'member_updates' AS table_name, 'changed_at' AS column_name, count(*) AS rows, count(*) - count(changed_at) AS nulls, count(DISTINCT changed_at) AS distinct_values FROM member_updates
UNION ALL
SELECT 'book_arrivals' AS table_name, 'isbn' AS column_name, count(*) AS rows, count(*) - count(isbn) AS nulls, count(DISTINCT isbn) AS distinct_values FROM book_arrivals
UNION ALL
SELECT 'book_arrivals' AS table_name, 'book_title' AS column_name, count(*) AS rows, count(*) - count(book_title) AS nulls, count(DISTINCT book_title) AS distinct_values FROM book_arrivals
UNION ALL
SELECT 'book_arrivals' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count(category) AS nulls, count(DISTINCT category) AS distinct_values FROM book_arrivals
UNION ALL
SELECT 'book_arrivals' AS table_name, 'rental_price' AS column_name, count(*) AS rows, count(*) - count(rental_price) AS nulls, count(DISTINCT rental_price) AS distinct_values FROM book_arrivals
UNION ALL
SELECT 'book_arrivals' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values FROM book_arrivals
UNION ALL
SELECT 'book_arrivals' AS table_name, 'author' AS column_name, count(*) AS rows, count(*) - count(author) AS nulls, count(DISTINCT author) AS distinct_values FROM book_arrivals
UNION ALL
SELECT 'book_arrivals' AS table_name, 'publisher' AS column_name, count(*) AS rows, count(*) - count(publisher) AS nulls, count(DISTINCT publisher) AS distinct_values FROM book_arrivals
UNION ALL
SELECT 'book_arrivals' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) - count(received_at) AS nulls, count(DISTINCT received_at) AS distinct_values FROM book_arrivals
UNION ALL
SELECT 'loan_cancellations' AS table_name, 'issued_id' AS column_name, count(*) AS rows, count(*) - count(issued_id) AS nulls, count(DISTINCT issued_id) AS distinct_values FROM loan_cancellations
UNION ALL
SELECT 'loan_cancellations' AS table_name, 'cancelled_at' AS column_name, count(*) AS rows, count(*) - count(cancelled_at) AS nulls, count(DISTINCT cancelled_at) AS distinct_values FROM loan_cancellations
UNION ALL
SELECT 'loan_cancellations' AS table_name, 'reason' AS column_name, count(*) AS rows, count(*) - count(reason) AS nulls, count(DISTINCT reason) AS distinct_values FROM loan_cancellations
