WITH loans AS (SELECT issued_id, min(issued_date) AS d FROM issued_status GROUP BY issued_id)
SELECT issued_id, CAST(d + 61 AS DATE) AS fine_date, CAST(31 AS DECIMAL(6,2)) AS fine_amount, TRUE AS is_paid
FROM loans
WHERE d + 61 <= DATE '2024-07-01'
  AND issued_id NOT IN (SELECT issued_id FROM fines)
  AND NOT EXISTS (SELECT 1 FROM return_status r
                  WHERE r.issued_id = loans.issued_id AND (r.return_date IS NULL OR r.return_date < loans.d + 61))
