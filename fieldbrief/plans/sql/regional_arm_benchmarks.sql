-- uses: plot_readings
WITH by_trial AS (
    SELECT state, crop, product, regime, metric, trial_id, count(*) AS n, sum(reading) AS total
    FROM plot_readings
    WHERE state IS NOT NULL AND crop IS NOT NULL AND product IS NOT NULL AND regime IS NOT NULL
    GROUP BY ALL
)
SELECT state, crop, product, regime, metric, sum(n)::BIGINT AS readings, count(*) AS trials,
       sum(total) / sum(n) AS plot_mean, avg(total / n) AS trial_mean
FROM by_trial
GROUP BY ALL
