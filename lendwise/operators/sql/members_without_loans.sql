-- members without loans
SELECT * FROM members m
WHERE NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_member_id = m.member_id)
