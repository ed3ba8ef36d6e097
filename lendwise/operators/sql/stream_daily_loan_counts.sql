-- stream daily loan counts: loans per non-null issue day over the whole stream
SELECT issued_date AS day, count(*) AS loans
FROM issued_status WHERE issued_date IS NOT NULL GROUP BY issued_date
