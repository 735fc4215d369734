-- uses: arm_means
WITH controls AS (
    SELECT trial_id, metric, arm_mean AS control_mean
    FROM arm_means
    WHERE product = 'NTC' AND regime = 'full'
)
SELECT trial_id, product, regime, metric, arm_mean, control_mean,
       if(abs(arm_mean - control_mean) < 1e-9, 0, arm_mean - control_mean) AS diff,
       100 * diff / nullif(control_mean, 0) AS pct_diff
FROM arm_means LEFT JOIN controls USING (trial_id, metric)
