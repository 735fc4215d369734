-- uses: arm_means
SELECT trial_id, metric, count(*) AS arms, sum(readings)::BIGINT AS readings,
       avg(arm_mean) AS site_mean, sum(total) / sum(readings) AS plot_mean
FROM arm_means
GROUP BY ALL
