-- uses: trial_means, trial_cohorts
WITH placed AS (
    SELECT trial_id, metric, state, crop, count(*) OVER region AS cohort_trials, trial_mean,
           sum(total) OVER region / sum(readings) OVER region AS regional_mean
    FROM trial_means JOIN trial_cohorts USING (trial_id)
    WINDOW region AS (PARTITION BY state, crop, metric)
)
SELECT *, if(abs(trial_mean - regional_mean) < 1e-9, 0, trial_mean - regional_mean) AS gap,
       100 * gap / nullif(regional_mean, 0) AS pct_gap,
       CASE sign(gap) WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'equal' END AS side
FROM placed
