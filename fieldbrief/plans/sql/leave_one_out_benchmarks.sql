-- uses: trial_means, trial_cohorts
WITH placed AS (
    SELECT *, count(*) OVER peers AS peer_trials, sum(readings) OVER peers AS peer_readings,
           sum(total) OVER peers / sum(readings) OVER peers AS peer_mean
    FROM trial_means JOIN trial_cohorts USING (trial_id)
    WINDOW peers AS (PARTITION BY state, crop, metric
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT trial_id, metric, readings / (readings + coalesce(peer_readings, 0)) AS own_share,
       peer_trials, peer_mean,
       if(abs(trial_mean - peer_mean) < 1e-9, 0, trial_mean - peer_mean) AS gap
FROM placed
