-- members registered
SELECT * FROM members
WHERE reg_date BETWEEN DATE '2021-06-01' AND DATE '2021-06-01' + 180
ORDER BY reg_date
