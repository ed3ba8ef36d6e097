-- books in category
SELECT * FROM books WHERE category = 'History'
