-- stream open loans: distinct loan ids with no return row
SELECT DISTINCT issued_id FROM issued_status i
WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
