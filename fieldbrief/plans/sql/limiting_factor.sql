-- uses: trial_means
WITH short AS (
    SELECT trial_id, metric, trial_mean, if(metric = 'stand', target_stand, lo) AS needed,
           100 * (needed - trial_mean) / needed AS shortfall_pct
    FROM trial_means LEFT JOIN metric_catalog USING (metric) LEFT JOIN trials USING (trial_id)
    WHERE isfinite(needed) AND needed > 0 AND needed - trial_mean >= 1e-9
)
SELECT DISTINCT ON (trial_id) *
FROM (SELECT *, count(*) OVER (PARTITION BY trial_id) AS shortfalls
      FROM short
      QUALIFY max(shortfall_pct) OVER (PARTITION BY trial_id) - shortfall_pct < 1e-9)
ORDER BY metric
