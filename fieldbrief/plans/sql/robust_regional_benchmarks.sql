-- uses: trial_means, trial_cohorts
WITH RECURSIVE passes AS (
    SELECT state, crop, metric, count(*) AS trials, list(trial_mean) AS means, 0 AS pass_no
    FROM trial_means JOIN trial_cohorts USING (trial_id)
    GROUP BY ALL
    UNION ALL
    SELECT state, crop, metric, trials, survivors, pass_no + 1
    FROM (SELECT *, list_avg(means) AS centre, 3 * list_stddev_samp(means) + 1e-9 AS reach,
                 [mean FOR mean IN means IF abs(mean - centre) <= reach] AS survivors
          FROM passes
          WHERE len(means) > 1)
    WHERE len(survivors) < len(means)
)
SELECT DISTINCT ON (state, crop, metric) state, crop, metric, trials, len(means) AS kept,
       pass_no AS rounds, list_avg(means) AS robust_mean
FROM passes
ORDER BY pass_no DESC
