-- uses: publish_regional_benchmarks, saved_averages
WITH fresh AS (
    UNPIVOT publish_regional_benchmarks ON COLUMNS('^avg_') INTO NAME metric VALUE computed
), kept AS (
    SELECT state, crop, metric, regional_value AS saved
    FROM saved_averages
    WHERE page = 1 AND saved IS NOT NULL AND metric IN (
        'avg_full_rate_n_applied', 'avg_reduced_rate_n_applied', 'avg_percent_of_n_reduced')
)
SELECT state, crop, metric, computed, saved,
       if(abs(saved - computed) < 1e-9, 0, saved - computed) AS drift,
       CASE WHEN saved IS NULL THEN 'not_saved'
            WHEN computed IS NULL THEN 'no_plots'
            WHEN abs(drift) - 0.05 * abs(computed) >= 1e-9 THEN 'outdated'
            ELSE 'ok' END AS status
FROM fresh FULL JOIN kept USING (state, crop, metric)
