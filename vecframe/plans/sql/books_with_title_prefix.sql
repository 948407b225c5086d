SELECT book_id, book_title FROM books WHERE starts_with(book_title, 'Atlas ')
