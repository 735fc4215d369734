-- uses: page_answers
SELECT * FROM page_answers
