-- fines by month
SELECT strftime(fine_date, '%Y-%m') AS fine_month, count(*) AS fines,
       CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(16,2)) AS total_amount,
       CAST(coalesce(sum(fine_amount) FILTER (WHERE is_paid), 0) AS DECIMAL(16,2)) AS paid_amount,
       CAST(coalesce(sum(fine_amount) FILTER (WHERE NOT is_paid), 0) AS DECIMAL(16,2)) AS unpaid_amount,
       CAST(coalesce(sum(fine_amount) FILTER (WHERE is_paid IS NULL), 0) AS DECIMAL(16,2)) AS unknown_amount
FROM fines GROUP BY 1
