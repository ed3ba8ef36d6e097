-- check varchar lengths
SELECT 'branch' AS table_name, 'branch_id' AS column_name, CAST(branch_id AS VARCHAR) AS row_key, branch_id AS value,
       CAST(length(rtrim(branch_id, ' ')) AS INTEGER) AS length
FROM branch WHERE length(rtrim(branch_id, ' ')) > 15
UNION ALL
SELECT 'branch' AS table_name, 'manager_id' AS column_name, CAST(branch_id AS VARCHAR) AS row_key, manager_id AS value,
       CAST(length(rtrim(manager_id, ' ')) AS INTEGER) AS length
FROM branch WHERE length(rtrim(manager_id, ' ')) > 15
UNION ALL
SELECT 'branch' AS table_name, 'branch_address' AS column_name, CAST(branch_id AS VARCHAR) AS row_key, branch_address AS value,
       CAST(length(rtrim(branch_address, ' ')) AS INTEGER) AS length
FROM branch WHERE length(rtrim(branch_address, ' ')) > 30
UNION ALL
SELECT 'branch' AS table_name, 'contact_no' AS column_name, CAST(branch_id AS VARCHAR) AS row_key, contact_no AS value,
       CAST(length(rtrim(contact_no, ' ')) AS INTEGER) AS length
FROM branch WHERE length(rtrim(contact_no, ' ')) > 30
UNION ALL
SELECT 'employees' AS table_name, 'emp_id' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, emp_id AS value,
       CAST(length(rtrim(emp_id, ' ')) AS INTEGER) AS length
FROM employees WHERE length(rtrim(emp_id, ' ')) > 15
UNION ALL
SELECT 'employees' AS table_name, 'emp_name' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, emp_name AS value,
       CAST(length(rtrim(emp_name, ' ')) AS INTEGER) AS length
FROM employees WHERE length(rtrim(emp_name, ' ')) > 30
UNION ALL
SELECT 'employees' AS table_name, 'position' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, position AS value,
       CAST(length(rtrim(position, ' ')) AS INTEGER) AS length
FROM employees WHERE length(rtrim(position, ' ')) > 30
UNION ALL
SELECT 'employees' AS table_name, 'branch_id' AS column_name, CAST(emp_id AS VARCHAR) AS row_key, branch_id AS value,
       CAST(length(rtrim(branch_id, ' ')) AS INTEGER) AS length
FROM employees WHERE length(rtrim(branch_id, ' ')) > 15
UNION ALL
SELECT 'books' AS table_name, 'isbn' AS column_name, CAST(isbn AS VARCHAR) AS row_key, isbn AS value,
       CAST(length(rtrim(isbn, ' ')) AS INTEGER) AS length
FROM books WHERE length(rtrim(isbn, ' ')) > 30
UNION ALL
SELECT 'books' AS table_name, 'book_title' AS column_name, CAST(isbn AS VARCHAR) AS row_key, book_title AS value,
       CAST(length(rtrim(book_title, ' ')) AS INTEGER) AS length
FROM books WHERE length(rtrim(book_title, ' ')) > 60
UNION ALL
SELECT 'books' AS table_name, 'category' AS column_name, CAST(isbn AS VARCHAR) AS row_key, category AS value,
       CAST(length(rtrim(category, ' ')) AS INTEGER) AS length
FROM books WHERE length(rtrim(category, ' ')) > 30
UNION ALL
SELECT 'books' AS table_name, 'status' AS column_name, CAST(isbn AS VARCHAR) AS row_key, status AS value,
       CAST(length(rtrim(status, ' ')) AS INTEGER) AS length
FROM books WHERE length(rtrim(status, ' ')) > 3
UNION ALL
SELECT 'books' AS table_name, 'author' AS column_name, CAST(isbn AS VARCHAR) AS row_key, author AS value,
       CAST(length(rtrim(author, ' ')) AS INTEGER) AS length
FROM books WHERE length(rtrim(author, ' ')) > 60
UNION ALL
SELECT 'books' AS table_name, 'publisher' AS column_name, CAST(isbn AS VARCHAR) AS row_key, publisher AS value,
       CAST(length(rtrim(publisher, ' ')) AS INTEGER) AS length
FROM books WHERE length(rtrim(publisher, ' ')) > 60
UNION ALL
SELECT 'members' AS table_name, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key, member_id AS value,
       CAST(length(rtrim(member_id, ' ')) AS INTEGER) AS length
FROM members WHERE length(rtrim(member_id, ' ')) > 15
UNION ALL
SELECT 'members' AS table_name, 'member_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key, member_name AS value,
       CAST(length(rtrim(member_name, ' ')) AS INTEGER) AS length
FROM members WHERE length(rtrim(member_name, ' ')) > 60
UNION ALL
SELECT 'members' AS table_name, 'member_address' AS column_name, CAST(member_id AS VARCHAR) AS row_key, member_address AS value,
       CAST(length(rtrim(member_address, ' ')) AS INTEGER) AS length
FROM members WHERE length(rtrim(member_address, ' ')) > 60
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_id' AS column_name, CAST(issued_id AS VARCHAR) AS row_key, issued_id AS value,
       CAST(length(rtrim(issued_id, ' ')) AS INTEGER) AS length
FROM issued_status WHERE length(rtrim(issued_id, ' ')) > 15
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_member_id' AS column_name, CAST(issued_id AS VARCHAR) AS row_key, issued_member_id AS value,
       CAST(length(rtrim(issued_member_id, ' ')) AS INTEGER) AS length
FROM issued_status WHERE length(rtrim(issued_member_id, ' ')) > 15
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_book_name' AS column_name, CAST(issued_id AS VARCHAR) AS row_key, issued_book_name AS value,
       CAST(length(rtrim(issued_book_name, ' ')) AS INTEGER) AS length
FROM issued_status WHERE length(rtrim(issued_book_name, ' ')) > 60
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_book_isbn' AS column_name, CAST(issued_id AS VARCHAR) AS row_key, issued_book_isbn AS value,
       CAST(length(rtrim(issued_book_isbn, ' ')) AS INTEGER) AS length
FROM issued_status WHERE length(rtrim(issued_book_isbn, ' ')) > 30
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_emp_id' AS column_name, CAST(issued_id AS VARCHAR) AS row_key, issued_emp_id AS value,
       CAST(length(rtrim(issued_emp_id, ' ')) AS INTEGER) AS length
FROM issued_status WHERE length(rtrim(issued_emp_id, ' ')) > 15
UNION ALL
SELECT 'return_status' AS table_name, 'return_id' AS column_name, CAST(return_id AS VARCHAR) AS row_key, return_id AS value,
       CAST(length(rtrim(return_id, ' ')) AS INTEGER) AS length
FROM return_status WHERE length(rtrim(return_id, ' ')) > 15
UNION ALL
SELECT 'return_status' AS table_name, 'issued_id' AS column_name, CAST(return_id AS VARCHAR) AS row_key, issued_id AS value,
       CAST(length(rtrim(issued_id, ' ')) AS INTEGER) AS length
FROM return_status WHERE length(rtrim(issued_id, ' ')) > 15
UNION ALL
SELECT 'return_status' AS table_name, 'return_book_name' AS column_name, CAST(return_id AS VARCHAR) AS row_key, return_book_name AS value,
       CAST(length(rtrim(return_book_name, ' ')) AS INTEGER) AS length
FROM return_status WHERE length(rtrim(return_book_name, ' ')) > 60
UNION ALL
SELECT 'return_status' AS table_name, 'return_book_isbn' AS column_name, CAST(return_id AS VARCHAR) AS row_key, return_book_isbn AS value,
       CAST(length(rtrim(return_book_isbn, ' ')) AS INTEGER) AS length
FROM return_status WHERE length(rtrim(return_book_isbn, ' ')) > 30
UNION ALL
SELECT 'fines' AS table_name, 'issued_id' AS column_name, CAST(fine_id AS VARCHAR) AS row_key, issued_id AS value,
       CAST(length(rtrim(issued_id, ' ')) AS INTEGER) AS length
FROM fines WHERE length(rtrim(issued_id, ' ')) > 15
