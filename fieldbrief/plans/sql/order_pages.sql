-- uses: saved_texts
SELECT file_id, trial_id, kind, file_name, page,
       row_number() OVER (PARTITION BY trial_id, kind ORDER BY page, file_name)::INTEGER AS slot_no
FROM saved_texts
