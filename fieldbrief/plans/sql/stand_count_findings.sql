-- uses: arm_numbers
WITH stands AS (
    SELECT trial_id, avg(number) AS mean_stand, max(number) AS highest, min(number) AS lowest,
           count(*) FILTER (control - number >= 1e-9) AS arms_below_control
    FROM (SELECT *, max(number) FILTER (product = 'NTC') OVER (PARTITION BY trial_id, regime)
                        AS control
          FROM arm_numbers
          WHERE page = 7 AND metric = '')
    GROUP BY ALL
), placed AS (
    SELECT *, if(isfinite(target_stand), target_stand, NULL) AS target,
           if(state || crop IS NULL, NULL, avg(mean_stand) OVER (PARTITION BY state, crop)) AS usual
    FROM stands LEFT JOIN trials USING (trial_id)
)
SELECT trial_id, mean_stand, 100 * (highest - lowest) / nullif(mean_stand, 0) AS spread_pct,
       spread_pct <= 3 - 1e-9 AS is_uniform,
       100 * (mean_stand - target) / nullif(target, 0) AS target_pct_gap,
       100 * (mean_stand - usual) / nullif(usual, 0) AS region_pct_gap,
       target - highest >= 1e-9 AS field_wide, arms_below_control
FROM placed
