-- uses: page_answers, comparison_answers
WITH folders AS (
    SELECT trial_id, kind, count(*) FILTER (status = 'ok') AS used,
           count(*) FILTER (status != 'ok') AS rejected,
           string_agg(summary, e'\n\n=== END OF PAGE SUMMARY ===\n\n' ORDER BY page) AS text
    FROM (SELECT *, 'page' AS kind FROM page_answers
          UNION ALL
          SELECT * EXCLUDE (setup), 'comparison' FROM comparison_answers WHERE setup = 'computed')
    GROUP BY ALL
)
SELECT trial_id, style, coalesce(used, 0) AS pages_used, coalesce(rejected, 0) AS pages_rejected,
       if(used > 0, 'ok', 'no_pages') AS status, sha256(prompt || e'\n\n' || text) AS report
FROM (FROM (SELECT DISTINCT trial_id FROM page_records), report_styles)
LEFT JOIN folders USING (trial_id, kind)
