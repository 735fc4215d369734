-- uses: text_lines
WITH lines AS (
    SELECT *, split(regexp_replace(line, '([.!?])[\s\v\x{85}\pZ]', '\1' || chr(10), 'g'), chr(10))
                  AS pieces
    FROM text_lines
    WHERE heading IS NULL
), statements AS (
    SELECT trial_id, kind, page, (page, file_name, line_no, piece_no) AS place,
           regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS statement
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no FROM lines)
)
SELECT trial_id, kind,
       row_number() OVER (PARTITION BY trial_id, kind ORDER BY min(place))::INTEGER AS statement_no,
       min(page) AS page, arg_min(statement, place) AS statement, count(*) AS occurrences
FROM statements
WHERE statement != ''
GROUP BY trial_id, kind, regexp_replace(lower(statements.statement), '[\s\v\x{85}\pZ]+', ' ', 'g')
