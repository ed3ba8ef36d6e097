-- check book status values
SELECT * FROM books WHERE status IS NULL OR status NOT IN ('yes', 'no')
