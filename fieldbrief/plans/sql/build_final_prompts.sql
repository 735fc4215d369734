-- uses: report_contexts
SELECT trial_id, style, context, length(context) AS context_chars,
       context_chars > 12000 AS over_budget
FROM report_contexts
WHERE status = 'ok'
