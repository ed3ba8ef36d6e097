WITH closed AS (SELECT issued_id FROM issued_status WHERE issued_id IN (SELECT issued_id FROM return_status)
                GROUP BY issued_id HAVING count(*) = count(CASE WHEN issued_date < DATE '2024-01-01' THEN 1 END)),
ids AS (SELECT 'issued_status' AS table_name, issued_id FROM issued_status
        UNION ALL SELECT 'return_status', issued_id FROM return_status
        UNION ALL SELECT 'fines', issued_id FROM fines)
SELECT table_name, count(*) AS rows_before, count(closed.issued_id) AS rows_archived,
       count(*) - count(closed.issued_id) AS rows_kept
FROM ids LEFT JOIN closed USING (issued_id) GROUP BY table_name
