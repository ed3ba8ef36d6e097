-- members by registration month
WITH monthly AS (
  SELECT strftime(reg_date, '%Y-%m') AS reg_month, count(*) AS new_members
  FROM members WHERE reg_date IS NOT NULL GROUP BY 1
)
SELECT reg_month, new_members, CAST(sum(new_members) OVER (ORDER BY reg_month) AS BIGINT) AS cumulative_members
FROM monthly
