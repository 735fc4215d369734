-- uses: arm_means
WITH members AS (
    SELECT trial_id, if(metric = 'stand', 7, 16) AS page, arm_mean,
           product || ': ' || CASE
               WHEN metric = 'stand' THEN if(regime = 'full', '100%N', '100%N -BMP')
               ELSE if(regime = 'full', 'N 100%_', 'N Reduced_') || metric END AS key
    FROM arm_means
    WHERE metric IN ('stand', 'yield', 'moisture') AND regime IN ('full', 'reduced')
)
SELECT trial_id, page, count(*) AS key_count, string_agg(key, '|' ORDER BY key) AS record_keys,
       sum(arm_mean) AS value_sum
FROM members
GROUP BY ALL
