-- member address history
WITH changes AS (
  SELECT DISTINCT member_id, change_id, member_address, changed_at FROM member_updates
  WHERE member_id IN (SELECT member_id FROM members)
), valid AS (
  SELECT * FROM changes c
  WHERE NOT EXISTS (SELECT 1 FROM changes d
                    WHERE d.member_id = c.member_id AND d.change_id > c.change_id AND d.changed_at <= c.changed_at)
)
SELECT member_id, member_address, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
       (SELECT min(changed_at) FROM valid v WHERE v.member_id = m.member_id) AS valid_to
FROM members m
UNION ALL
SELECT member_id, member_address, changed_at, lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at) FROM valid
