-- uses: report_contexts
SELECT trial_id, style, files, status, sha256(context) AS report
FROM report_contexts
WHERE kind = 'comparison'
