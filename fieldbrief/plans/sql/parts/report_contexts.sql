-- uses: concat_summaries
SELECT trial_id, kind, style, pages AS files, status,
       if(status = 'ok', prompt || e'\n\n' || text, NULL) AS context
FROM concat_summaries JOIN report_styles USING (kind)
