-- uses: plot_readings
SELECT trial_id, product, regime, metric, count(*) AS readings, sum(reading) AS total,
       avg(reading) AS arm_mean, var_samp(reading) AS variance
FROM plot_readings
WHERE product IS NOT NULL AND regime IS NOT NULL
GROUP BY ALL
