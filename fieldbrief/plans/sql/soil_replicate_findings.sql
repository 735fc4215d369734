-- uses: record_entries, saved_averages, trial_cohorts
WITH fields AS (
    SELECT trial_id, replicate_metric AS metric, count(*) AS replicates, avg(number) AS site_mean,
           min(number) AS lowest, max(number) AS highest, max(number) - min(number) AS spread
    FROM record_entries
    WHERE page = 6 AND replicate_metric != 'ID' AND number IS NOT NULL
    GROUP BY trial_id, replicate_metric
), regions AS (
    SELECT trial_id, substr(metric, 14) AS metric, regional_value AS regional_mean
    FROM trial_cohorts JOIN saved_averages USING (state, crop)
    WHERE page = 6 AND starts_with(saved_averages.metric, 'Regional_Avg_')
)
SELECT fields.*, regional_mean,
       if(abs(site_mean - regional_mean) < 1e-9, 0, site_mean - regional_mean) AS gap,
       CASE WHEN gap > 0 THEN 'above' WHEN gap < 0 THEN 'below' WHEN gap = 0 THEN 'equal' END
           AS side
FROM fields LEFT JOIN regions USING (trial_id, metric)
