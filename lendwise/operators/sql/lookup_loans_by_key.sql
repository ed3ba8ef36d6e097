-- lookup loans by key
SELECT * FROM issued_status
WHERE issued_id IN (SELECT issued_id FROM loan_cancellations)
