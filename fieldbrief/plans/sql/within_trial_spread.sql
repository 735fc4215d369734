-- uses: arm_means
SELECT trial_id, metric, count(*) AS arms, min(arm_mean) AS lowest, max(arm_mean) AS highest,
       if(abs(highest - lowest) < 1e-9, 0, highest - lowest) AS spread,
       if(abs(avg(arm_mean)) < 1e-9, NULL, 100 * spread / abs(avg(arm_mean))) AS spread_pct,
       spread_pct <= 3 - 1e-9 AS is_uniform
FROM arm_means
GROUP BY trial_id, metric
