-- uses: trial_means, trial_cohorts
SELECT *, (trial_mean - peer_mean) / peer_sd AS z_score, if(z_score > 0, 'high', 'low') AS side
FROM (SELECT trial_id, metric, count(*) OVER region AS cohort_trials, trial_mean,
             avg(trial_mean) OVER region AS peer_mean,
             stddev_samp(trial_mean) OVER region AS peer_sd
      FROM trial_means JOIN trial_cohorts USING (trial_id)
      WINDOW region AS (PARTITION BY state, crop, metric))
WHERE peer_sd >= 1e-9 AND abs(z_score) - 2 >= 1e-9
