WITH f AS (SELECT *, (SELECT min(issued_date) FROM issued_status i WHERE i.issued_id = fines.issued_id) AS d FROM fines)
SELECT fine_id, issued_id, 'unknown_loan' AS problem FROM f
WHERE NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_id = f.issued_id)
UNION ALL SELECT fine_id, issued_id, 'second_fine' FROM f
WHERE EXISTS (SELECT 1 FROM fines o WHERE o.issued_id = f.issued_id AND o.fine_id < f.fine_id)
UNION ALL SELECT fine_id, issued_id, 'already_returned' FROM f
WHERE EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = f.issued_id AND r.return_date < f.fine_date)
UNION ALL SELECT fine_id, issued_id, 'too_early' FROM f WHERE fine_date - (d + 30) <= 30
UNION ALL SELECT fine_id, issued_id, 'wrong_amount' FROM f WHERE fine_amount <> fine_date - (d + 30)
