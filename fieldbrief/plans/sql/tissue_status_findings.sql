-- uses: record_entries, trial_cohorts
SELECT trial_id, record_key[1] AS nutrient, number AS tissue_pct,
       CASE WHEN (isfinite(lo) OR isfinite(hi)) IS NOT TRUE THEN 'unrated'
            WHEN isfinite(lo) AND lo - number >= 1e-9 THEN 'deficient'
            WHEN isfinite(hi) AND number - hi >= 1e-9 THEN 'high'
            ELSE 'sufficient' END AS band,
       if(state IS NULL, NULL, avg(number) OVER (PARTITION BY state, crop, record_key))
           AS regional_mean,
       100 * (number - regional_mean) / nullif(regional_mean, 0) AS pct_gap
FROM record_entries
LEFT JOIN trial_cohorts USING (trial_id)
LEFT JOIN metric_catalog ON metric = 'tissue_' || lower(record_key[1])
WHERE page = 4 AND record_key IN ('N%', 'P%', 'K%', 'S%') AND number IS NOT NULL
