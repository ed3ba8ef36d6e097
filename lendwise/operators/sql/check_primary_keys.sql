-- check primary keys
SELECT 'branch' AS table_name, CAST(branch_id AS VARCHAR) AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM branch GROUP BY ALL) d
GROUP BY branch_id HAVING branch_id IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'employees' AS table_name, CAST(emp_id AS VARCHAR) AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM employees GROUP BY ALL) d
GROUP BY emp_id HAVING emp_id IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'books' AS table_name, CAST(isbn AS VARCHAR) AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM books GROUP BY ALL) d
GROUP BY isbn HAVING isbn IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'members' AS table_name, CAST(member_id AS VARCHAR) AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM members GROUP BY ALL) d
GROUP BY member_id HAVING member_id IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'issued_status' AS table_name, CAST(issued_id AS VARCHAR) AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM issued_status GROUP BY ALL) d
GROUP BY issued_id HAVING issued_id IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'return_status' AS table_name, CAST(return_id AS VARCHAR) AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM return_status GROUP BY ALL) d
GROUP BY return_id HAVING return_id IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'fines' AS table_name, CAST(fine_id AS VARCHAR) AS key_value,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM fines GROUP BY ALL) d
GROUP BY fine_id HAVING fine_id IS NULL OR sum(copies) > 1
