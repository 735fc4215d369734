SELECT file_id, trial_id, kind, file_name, modified_at,
       regexp_extract(file_name, 'page([0-9]{1,9})_page_summary\.txt', 1) AS digits,
       coalesce(try_cast(digits AS INTEGER), 9999) AS page,
       regexp_replace(content, '\r\n?', chr(10), 'g') AS lines,
       regexp_replace(lines, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS text
FROM summary_files
WHERE ends_with(file_name, '.txt')
