-- dedupe loans
WITH d AS (SELECT DISTINCT * FROM issued_status),
conflicting AS (SELECT issued_id FROM d GROUP BY issued_id HAVING count(*) > 1)
SELECT * FROM d WHERE issued_id NOT IN (SELECT issued_id FROM conflicting)
