-- uses: current_records, saved_texts
SELECT trial_id, page, kind, record_id, loaded_at, max(modified_at) AS saved_at,
       CASE WHEN saved_at IS NULL THEN 'missing' WHEN saved_at < loaded_at THEN 'stale' END
           AS reason
FROM (SELECT *, unnest(['page', 'comparison']) AS kind FROM current_records)
LEFT JOIN saved_texts USING (trial_id, page, kind)
WHERE page IN (1, 3, 4, 5, 6, 7, 9, 10, 16)
GROUP BY trial_id, page, kind, record_id, loaded_at
HAVING reason IS NOT NULL
