-- late returns
SELECT r.return_id, r.issued_id, i.issued_member_id, i.issued_date, r.return_date,
       CAST(r.return_date - (i.issued_date + 30) AS INTEGER) AS days_late
FROM return_status r JOIN issued_status i ON r.issued_id = i.issued_id
WHERE r.return_date > i.issued_date + 30
