-- uses: saved_texts
SELECT trial_id, kind, count(text) AS pages, if(count(text) = 0, 'no_files', 'ok') AS status,
       coalesce(string_agg(text, e'\n\n=== END OF PAGE SUMMARY ===\n\n' ORDER BY page, file_name),
                '') AS text
FROM (SELECT DISTINCT trial_id, kind FROM summary_files)
LEFT JOIN saved_texts USING (trial_id, kind)
GROUP BY trial_id, kind
