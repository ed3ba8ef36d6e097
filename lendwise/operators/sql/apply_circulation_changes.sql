-- apply circulation changes: row counts per changed table
WITH bad AS (
  SELECT count(*) AS n FROM book_arrivals a
  WHERE a.isbn IS NULL
     OR EXISTS (SELECT 1 FROM books b WHERE b.isbn = a.isbn)
     OR (SELECT count(*) FROM book_arrivals x WHERE x.isbn = a.isbn) > 1
     OR length(rtrim(a.isbn, ' ')) > 30 OR length(rtrim(a.book_title, ' ')) > 60
     OR length(rtrim(a.category, ' ')) > 30 OR length(rtrim(a.status, ' ')) > 3
     OR length(rtrim(a.author, ' ')) > 60 OR length(rtrim(a.publisher, ' ')) > 60
), inserted AS (
  SELECT CASE WHEN (SELECT n FROM bad) = 0 THEN (SELECT count(*) FROM book_arrivals) ELSE 0 END AS n
), ranked AS (
  SELECT member_id, member_address, row_number() OVER (PARTITION BY member_id ORDER BY change_id DESC) AS rn
  FROM member_updates
), updated AS (
  SELECT count(*) AS n FROM members m JOIN ranked r ON r.member_id = m.member_id AND r.rn = 1
  WHERE r.member_address IS DISTINCT FROM m.member_address
), doomed AS (
  SELECT DISTINCT c.issued_id FROM loan_cancellations c
  WHERE EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_id = c.issued_id)
    AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = c.issued_id)
), loans_deleted AS (
  SELECT count(*) AS n FROM issued_status WHERE issued_id IN (SELECT issued_id FROM doomed)
), fines_deleted AS (
  SELECT count(*) AS n FROM fines WHERE issued_id IN (SELECT issued_id FROM doomed)
)
SELECT 'books' AS table_name, (SELECT count(*) FROM books) AS rows_before,
       (SELECT count(*) FROM books) + (SELECT n FROM inserted) AS rows_after,
       (SELECT n FROM inserted) AS rows_inserted, 0 AS rows_updated, 0 AS rows_deleted
UNION ALL
SELECT 'members', (SELECT count(*) FROM members), (SELECT count(*) FROM members), 0, (SELECT n FROM updated), 0
UNION ALL
SELECT 'issued_status', (SELECT count(*) FROM issued_status),
       (SELECT count(*) FROM issued_status) - (SELECT n FROM loans_deleted), 0, 0, (SELECT n FROM loans_deleted)
UNION ALL
SELECT 'fines', (SELECT count(*) FROM fines),
       (SELECT count(*) FROM fines) - (SELECT n FROM fines_deleted), 0, 0, (SELECT n FROM fines_deleted)
