-- uses: plot_readings
WITH by_trial AS (
    SELECT state, crop, metric, trial_id, count(*) AS n, sum(reading) AS total,
           avg(reading) AS mean, max(reading) AS highest
    FROM plot_readings
    WHERE state IS NOT NULL AND crop IS NOT NULL
    GROUP BY ALL
)
SELECT state, crop, metric, sum(n)::BIGINT AS readings, count(*) AS trials,
       sum(total) / sum(n) AS plot_mean, avg(mean) AS trial_mean, avg(highest) AS mean_of_maxima
FROM by_trial
GROUP BY ALL
