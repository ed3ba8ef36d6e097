-- member activity summary
SELECT m.member_id,
       count(i.issued_id) AS loans,
       count(i.issued_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)) AS open_loans,
       max(i.issued_date) AS last_issued_date
FROM members m LEFT JOIN issued_status i ON i.issued_member_id = m.member_id
GROUP BY m.member_id
