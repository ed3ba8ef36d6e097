-- staff cost by branch
SELECT branch_id, count(*) AS staff, sum(salary) AS total_salary
FROM employees GROUP BY branch_id
UNION ALL
SELECT b.branch_id, 0, NULL FROM branch b
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.branch_id = b.branch_id)
