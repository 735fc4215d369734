-- uses: text_lines
WITH sections AS (
    SELECT file_id, trial_id, kind, page, headings, coalesce(max(heading), 'other') AS section,
           string_agg(if(heading IS NULL, line, ''), chr(10) ORDER BY line_no) AS lines,
           regexp_replace(lines, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS body
    FROM (SELECT *, count(heading) OVER (PARTITION BY file_id ORDER BY line_no) AS headings
          FROM text_lines)
    GROUP BY file_id, trial_id, kind, page, headings
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY headings)::INTEGER AS section_no,
       trial_id, kind, page, section, body
FROM sections
WHERE headings > 0 OR body != ''
