-- stream member address upserts: members after applying the latest change per member
WITH ranked AS (
  SELECT member_id, member_address, row_number() OVER (PARTITION BY member_id ORDER BY change_id DESC) AS rn
  FROM member_updates
)
SELECT m.member_id, m.member_name,
       CASE WHEN r.member_id IS NOT NULL THEN r.member_address ELSE m.member_address END AS member_address,
       m.reg_date
FROM members m LEFT JOIN ranked r ON r.member_id = m.member_id AND r.rn = 1
