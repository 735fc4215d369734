-- uses: text_lines, current_records
WITH passages AS (
    SELECT file_id, trial_id, page, line FROM text_lines WHERE kind = 'page' AND heading IS NULL
    UNION ALL
    SELECT NULL, trial_id, page, record_json FROM current_records
), figures AS (
    SELECT file_id, trial_id, page,
           ltrim(replace(split_part(quoted, '.', 1), ',', ''), '0') AS whole,
           rtrim(split_part(quoted, '.', 2), '0') AS fraction,
           if(whole = '', '0', whole) || if(fraction = '', '', '.' || fraction) AS figure
    FROM (SELECT *, unnest(regexp_extract_all(line, '[0-9]+(,[0-9]{3})*([.][0-9]+)?')) AS quoted
          FROM passages)
)
SELECT file_id, figure, trial_id, page, count(*) AS mentions
FROM figures
SEMI JOIN (FROM current_records WHERE record_json IS NOT NULL) USING (trial_id, page)
ANTI JOIN (FROM figures WHERE file_id IS NULL) USING (trial_id, page, figure)
GROUP BY ALL
