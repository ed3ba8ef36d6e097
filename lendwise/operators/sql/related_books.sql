-- related books: the five others with the largest share of common readers, of which there must be two
WITH read AS (SELECT DISTINCT member_id, isbn FROM archive_loans WHERE member_id IS NOT NULL AND isbn IS NOT NULL),
readers AS (SELECT isbn, count(*) AS n FROM read GROUP BY isbn),
pairs AS (SELECT a.isbn, b.isbn AS related_isbn, count(*) AS common_readers
          FROM read a JOIN read b ON a.member_id = b.member_id AND a.isbn <> b.isbn
          GROUP BY a.isbn, b.isbn HAVING count(*) >= 2),
scored AS (SELECT p.*, common_readers / (r.n + s.n - common_readers) AS likeness
           FROM pairs p JOIN readers r ON r.isbn = p.isbn JOIN readers s ON s.isbn = p.related_isbn),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY isbn ORDER BY likeness DESC, common_readers DESC, related_isbn) AS int) AS rank
           FROM scored)
SELECT isbn, rank, related_isbn, common_readers, likeness FROM ranked WHERE rank <= 5
