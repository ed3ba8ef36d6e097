-- delete cancelled loans
SELECT * FROM issued_status i
WHERE NOT (i.issued_id IN (SELECT issued_id FROM loan_cancellations)
           AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id))
