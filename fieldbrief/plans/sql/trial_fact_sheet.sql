-- uses: plot_readings, record_entries
WITH counted AS (
    SELECT experiment__id AS trial_id, count(DISTINCT (treatment__product, regime)) AS arms
    FROM plots JOIN regime_aliases ON regime_label = treatment__regime_label
    WHERE treatment__product IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT trial_id,
           avg(reading) FILTER (metric = 'yield' AND product = 'NTC' AND regime = 'full')
               AS control_yield,
           avg(reading) FILTER (metric = 'yield' AND product != 'NTC' AND regime = 'reduced')
               AS treated_yield,
           treated_yield - control_yield AS yield_gap,
           avg(reading) FILTER (metric = 'stand') AS stand,
           avg(reading) FILTER (metric = 'fresh_weight') AS fresh_weight,
           avg(reading) FILTER (metric = 'tissue_n') AS tissue_n,
           avg(reading) FILTER (metric = 'soil_nitrate') AS soil_nitrate
    FROM plot_readings
    WHERE product IS NOT NULL AND regime IS NOT NULL
    GROUP BY trial_id
), soil AS (
    SELECT trial_id, number AS soil_ph FROM record_entries WHERE page = 3 AND record_key = 'pH'
)
SELECT trial_id, trial_name, grower, field_name, county, state, crop, planting_date, full_rate,
       reduced_rate,
       if(isfinite(reduced_rate - full_rate), reduced_rate - full_rate, NULL) AS n_diff,
       100 * n_diff / nullif(full_rate, 0) AS n_diff_pct, coalesce(arms, 0) AS arms,
       measured.* EXCLUDE (trial_id), soil_ph
FROM trials
LEFT JOIN counted USING (trial_id)
LEFT JOIN measured USING (trial_id)
LEFT JOIN soil USING (trial_id)
