-- refresh reports by month: each report over all rows delivered up to each month
WITH months AS (
  SELECT DISTINCT strftime(issued_date, '%Y-%m') AS month FROM issued_status WHERE issued_date IS NOT NULL
  UNION SELECT DISTINCT strftime(return_date, '%Y-%m') FROM return_status WHERE return_date IS NOT NULL
), pairs AS (
  SELECT coalesce(strftime(i.issued_date, '%Y-%m'), '') AS delivered, i.issued_id, i.issued_emp_id,
         b.isbn, b.book_title, b.category, b.rental_price
  FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
), income AS (
  SELECT m.month, p.category, sum(p.rental_price) AS income, count(*) AS loans
  FROM months m JOIN pairs p ON p.delivered <= m.month GROUP BY ALL
), counts AS (
  SELECT m.month, p.isbn, p.book_title, count(p.issued_id) AS loans
  FROM months m JOIN pairs p ON p.delivered <= m.month GROUP BY ALL
), branch_pairs AS (
  SELECT p.delivered, p.issued_id, p.rental_price, br.branch_id
  FROM pairs p JOIN employees e ON e.emp_id = p.issued_emp_id JOIN branch br ON br.branch_id = e.branch_id
), returned AS (
  SELECT issued_id, coalesce(strftime(return_date, '%Y-%m'), '') AS delivered FROM return_status
), matched AS (
  SELECT m.month, p.branch_id, p.rental_price, r.issued_id IS NOT NULL AS is_returned
  FROM months m JOIN branch_pairs p ON p.delivered <= m.month
  LEFT JOIN returned r ON r.issued_id = p.issued_id AND r.delivered <= m.month
), performance AS (
  SELECT month, branch_id, count(*) AS loans, sum(rental_price) FILTER (WHERE is_returned) AS income FROM matched GROUP BY ALL
), found AS (
  SELECT month, 'income_by_category' AS report, count(*) AS n, sum(loans) AS loans, sum(income) AS income FROM income GROUP BY month
  UNION ALL SELECT month, 'branch_performance', count(*), sum(loans), sum(income) FROM performance GROUP BY month
  UNION ALL SELECT month, 'book_issued_count', count(*), sum(loans), NULL FROM counts GROUP BY month
)
SELECT m.month, r.report, CAST(coalesce(n, 0) AS BIGINT) AS "rows", CAST(coalesce(loans, 0) AS BIGINT) AS loans, CAST(income AS DOUBLE) AS income
FROM months m CROSS JOIN (VALUES ('income_by_category'), ('branch_performance'), ('book_issued_count')) r(report)
LEFT JOIN found f ON f.month = m.month AND f.report = r.report
