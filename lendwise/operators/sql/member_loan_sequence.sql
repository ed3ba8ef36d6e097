-- member loan sequence
WITH loans AS (
  SELECT DISTINCT issued_member_id, issued_id, issued_date FROM issued_status
  WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL
)
SELECT issued_member_id, issued_id, issued_date,
       CAST(row_number() OVER w AS INTEGER) AS loan_number,
       CAST(issued_date - lag(issued_date) OVER w AS INTEGER) AS days_since_previous
FROM loans
WINDOW w AS (PARTITION BY issued_member_id ORDER BY issued_date, issued_id)
