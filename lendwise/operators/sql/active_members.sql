-- active members
SELECT * FROM members
WHERE member_id IN (SELECT issued_member_id FROM issued_status
                    WHERE issued_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-21')
