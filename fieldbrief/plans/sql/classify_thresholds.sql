-- uses: trial_means
WITH bounds AS (
    SELECT metric, if(isfinite(lo), lo, NULL) AS lo, if(isfinite(hi), hi, NULL) AS hi
    FROM metric_catalog
)
SELECT trial_id, metric, trial_mean, lo, hi,
       CASE WHEN lo IS NULL AND hi IS NULL THEN 'unrated'
            WHEN lo - trial_mean >= 1e-9 THEN 'deficient'
            WHEN trial_mean - hi >= 1e-9 THEN 'high'
            ELSE 'sufficient' END AS band
FROM trial_means LEFT JOIN bounds USING (metric)
