-- uses: arm_numbers, trial_cohorts
WITH arms AS (
    SELECT trial_id, product, regime, product = 'NTC' AND regime = 'full' AS is_full_control,
           max(number) FILTER (metric = 'yield') AS grain_yield,
           max(number) FILTER (metric = 'moisture') AS moisture
    FROM arm_numbers
    WHERE page = 16 AND metric IN ('yield', 'moisture')
    GROUP BY ALL
), regions AS (
    SELECT state, crop, avg(grain_yield) AS usual_yield, avg(moisture) AS usual_moisture
    FROM arms JOIN trial_cohorts USING (trial_id)
    WHERE is_full_control
    GROUP BY ALL
)
SELECT trial_id, product, regime, grain_yield, moisture,
       grain_yield - max(grain_yield) FILTER (product = 'NTC') OVER (PARTITION BY trial_id, regime)
           AS yield_vs_matched,
       moisture - max(moisture) FILTER (is_full_control) OVER (PARTITION BY trial_id)
           AS moisture_vs_full,
       grain_yield - usual_yield AS yield_vs_region, moisture - usual_moisture AS moisture_vs_region
FROM arms LEFT JOIN trial_cohorts USING (trial_id) LEFT JOIN regions USING (state, crop)
