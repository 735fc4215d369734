-- uses: text_lines, current_records, extract_completions
-- Every figure, in its shortest form, of the saved texts, records, benchmark files and replies.
WITH reply_lines AS (
    SELECT call_id, unnest(regexp_split_to_array(answer, '[\r\n]')) AS line FROM extract_completions
), passages AS (
    SELECT 'text' AS source, file_id::VARCHAR AS id, line FROM text_lines WHERE heading IS NULL
    UNION ALL
    SELECT 'record', record_id::VARCHAR, record_json FROM current_records
    UNION ALL
    SELECT 'benchmark', concat_ws('/', state, crop, file_name), content FROM comparative_files
    UNION ALL
    SELECT 'reply', call_id::VARCHAR, line FROM reply_lines
    WHERE lower(regexp_replace(line, '[^A-Za-z]', '', 'g'))
          NOT IN ('groundtruth', 'technicalunderstanding', 'salestakeaway')
)
SELECT source, id, ltrim(replace(split_part(quoted, '.', 1), ',', ''), '0') AS whole,
       rtrim(split_part(quoted, '.', 2), '0') AS fraction,
       if(whole = '', '0', whole) || if(fraction = '', '', '.' || fraction) AS figure
FROM (SELECT source, id,
             unnest(regexp_extract_all(line, '[0-9]+(,[0-9]{3})*([.][0-9]+)?')) AS quoted
      FROM passages)
