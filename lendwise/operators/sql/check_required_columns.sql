-- check required columns
SELECT 'branch' AS table_name, 'branch_id' AS column_name, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS null_rows FROM branch
UNION ALL
SELECT 'employees' AS table_name, 'emp_id' AS column_name, CAST(count(*) FILTER (WHERE emp_id IS NULL) AS BIGINT) AS null_rows FROM employees
UNION ALL
SELECT 'books' AS table_name, 'isbn' AS column_name, CAST(count(*) FILTER (WHERE isbn IS NULL) AS BIGINT) AS null_rows FROM books
UNION ALL
SELECT 'members' AS table_name, 'member_id' AS column_name, CAST(count(*) FILTER (WHERE member_id IS NULL) AS BIGINT) AS null_rows FROM members
UNION ALL
SELECT 'issued_status' AS table_name, 'issued_id' AS column_name, CAST(count(*) FILTER (WHERE issued_id IS NULL) AS BIGINT) AS null_rows FROM issued_status
UNION ALL
SELECT 'return_status' AS table_name, 'return_id' AS column_name, CAST(count(*) FILTER (WHERE return_id IS NULL) AS BIGINT) AS null_rows FROM return_status
UNION ALL
SELECT 'fines' AS table_name, 'fine_id' AS column_name, CAST(count(*) FILTER (WHERE fine_id IS NULL) AS BIGINT) AS null_rows FROM fines
UNION ALL
SELECT 'fines' AS table_name, 'issued_id' AS column_name, CAST(count(*) FILTER (WHERE issued_id IS NULL) AS BIGINT) AS null_rows FROM fines
UNION ALL
SELECT 'fines' AS table_name, 'fine_date' AS column_name, CAST(count(*) FILTER (WHERE fine_date IS NULL) AS BIGINT) AS null_rows FROM fines
UNION ALL
SELECT 'fines' AS table_name, 'fine_amount' AS column_name, CAST(count(*) FILTER (WHERE fine_amount IS NULL) AS BIGINT) AS null_rows FROM fines
