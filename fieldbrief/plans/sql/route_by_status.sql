-- uses: page_answers, comparison_answers
SELECT kind, page, status, count(*) AS trials, min(trial_id) AS first_trial_id
FROM (SELECT 'page' AS kind, trial_id, page, status FROM page_answers
      UNION ALL
      SELECT 'comparison', trial_id, page, status FROM comparison_answers WHERE setup = 'saved')
GROUP BY ALL
