-- uses: publish_regional_benchmarks
SELECT coalesce(plot_rows, 0) AS plot_rows, COLUMNS('^avg_')
FROM (SELECT 'MN' AS state, 'Corn' AS crop)
LEFT JOIN publish_regional_benchmarks USING (state, crop)
