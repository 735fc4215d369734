-- uses: comparison_answers
SELECT * EXCLUDE (setup) FROM comparison_answers WHERE setup = 'saved'
