-- uses: record_entries, trial_cohorts
WITH fields AS (
    SELECT trial_id, replicate_metric AS metric, count(*) AS replicates, avg(number) AS site_mean,
           max(number) - min(number) AS spread,
           100 * spread / nullif(abs(site_mean), 0) AS spread_pct
    FROM record_entries
    WHERE page = 6 AND replicate_metric != 'ID' AND number IS NOT NULL
    GROUP BY trial_id, replicate_metric
)
SELECT fields.*,
       if(state IS NULL, NULL, 100 * (site_mean / nullif(avg(site_mean) OVER region, 0) - 1))
           AS region_pct_gap
FROM fields LEFT JOIN trial_cohorts USING (trial_id)
WINDOW region AS (PARTITION BY state, crop, metric)
