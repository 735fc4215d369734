-- uses: extract_completions
SELECT DISTINCT ON (trial_id) trial_id, call_id, length(answer) AS report_chars,
       left(answer, 5000) AS preview, report_chars > 5000 AS is_cut
FROM extract_completions JOIN model_calls USING (call_id)
WHERE kind = 'report' AND outcome = 'choices'
ORDER BY called_at DESC, call_id DESC
