-- uses: current_records, record_entries, trial_cohorts
WITH plans AS (
    SELECT trial_id,
           max(number) FILTER (record_key = 'experiment__fertilizer_total_n_lba_pos_ctl_avg')
               AS full_n,
           max(number) FILTER (record_key = 'experiment__fertilizer_total_n_lba_neg_ctl_avg')
               AS reduced_n,
           100 * (reduced_n - full_n) / nullif(full_n, 0) AS cut_pct
    FROM current_records LEFT JOIN record_entries USING (trial_id, page)
    WHERE page = 1 AND object IS NOT NULL
    GROUP BY trial_id
)
SELECT plans.*,
       if(state IS NULL, NULL, avg(cut_pct) OVER (PARTITION BY state, crop)) AS regional_pct,
       full_n - reduced_n + full_n * regional_pct / 100 AS extra_cut,
       CASE WHEN abs(extra_cut) < 1e-9 THEN 'equal' WHEN extra_cut > 0 THEN 'aggressive'
            WHEN extra_cut < 0 THEN 'conservative' END AS stance
FROM plans LEFT JOIN trial_cohorts USING (trial_id)
