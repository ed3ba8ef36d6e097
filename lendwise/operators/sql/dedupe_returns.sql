-- dedupe returns
WITH d AS (SELECT DISTINCT * FROM return_status),
conflicting AS (SELECT return_id FROM d GROUP BY return_id HAVING count(*) > 1)
SELECT * FROM d WHERE return_id NOT IN (SELECT return_id FROM conflicting)
