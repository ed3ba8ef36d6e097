-- duplicate returns
SELECT issued_id, count(DISTINCT return_id) AS return_ids,
       min(return_date) AS first_return, max(return_date) AS last_return
FROM return_status GROUP BY issued_id HAVING count(DISTINCT return_id) >= 2
