WITH active AS (SELECT DISTINCT issued_member_id AS m, date_trunc('month', issued_date) AS month FROM issued_status
                WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL),
first AS (SELECT m, min(month) AS cohort FROM active GROUP BY m),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS int) AS months_since,
       cohort_size, count(*) AS active_members, count(*) / cohort_size AS retention
FROM active JOIN first USING (m) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
