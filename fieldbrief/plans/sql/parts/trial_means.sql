-- uses: plot_readings
SELECT trial_id, metric, count(*) AS readings, sum(reading) AS total, avg(reading) AS trial_mean
FROM plot_readings
GROUP BY ALL
