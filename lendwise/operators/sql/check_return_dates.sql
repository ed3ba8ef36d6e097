-- check return dates
SELECT r.return_id, r.issued_id, i.issued_date, r.return_date,
       CAST(i.issued_date - r.return_date AS INTEGER) AS days_early
FROM return_status r JOIN issued_status i ON r.issued_id = i.issued_id
WHERE r.return_date < i.issued_date
