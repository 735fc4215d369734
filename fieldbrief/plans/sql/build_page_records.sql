-- uses: site_means, delta_vs_control, nutrient_totals, reduced_inputs
WITH first_plots AS (
    SELECT DISTINCT ON (experiment__id) * FROM plots ORDER BY plot__id
), totals AS (
    SELECT *, max(n_total) FILTER (product = 'NTC' AND regime = 'full') OVER (PARTITION BY trial_id)
                  AS control,
           if(abs(n_total - control) < 1e-9, 0, n_total - control) AS diff,
           if(abs(control) < 1e-9, NULL, 100 * diff / control) AS pct_diff
    FROM nutrient_totals
), arm_figures AS (
    SELECT trial_id, product, regime, 5 AS page,
           unnest(['_N_Total_lb_ac', '_P_Total_lb_ac', '_K_Total_lb_ac', '_S_Total_lb_ac',
                   '_N_Diff_from_Full', '_N_Percent_Diff']) AS ending,
           unnest([n_total, p_total, k_total, s_total, diff, pct_diff]) AS value
    FROM totals
    UNION ALL
    SELECT trial_id, product, regime, page, ending, [arm_mean, diff, pct_diff][figure]
    FROM delta_vs_control JOIN (VALUES
        ('stand', 7, '', 1), ('fresh_weight', 9, '_Fresh_Weight_Diff_g', 2),
        ('fresh_weight', 9, '_Percent_Diff', 3), ('tissue_n', 10, '_N_Percent', 1),
        ('tissue_p', 10, '_P_Percent', 1), ('yield', 16, '_yield', 1),
        ('moisture', 16, '_moisture', 1)) AS places(metric, page, ending, figure) USING (metric)
), numbers AS (
    SELECT trial_id, page, product || ': ' || CASE
               WHEN page = 16 THEN if(regime = 'full', 'N 100%', 'N Reduced')
               ELSE if(regime = 'full', '100%N', '100%N -BMP') END || ending AS record_key, value
    FROM arm_figures WHERE regime IN ('full', 'reduced')
    UNION ALL
    SELECT experiment__id, 1, name, value
    FROM (UNPIVOT first_plots ON COLUMNS('^experiment__fertilizer'))
    UNION ALL
    SELECT trial_id, page, key, site_mean
    FROM site_means JOIN (VALUES
        ('soil_nitrate', 3, 'Nitrate (lbs)'), ('tissue_n', 4, 'N%'), ('tissue_p', 4, 'P%'),
        ('tissue_k', 4, 'K%'), ('tissue_s', 4, 'S%'), ('tissue_n', 10, 'N_Site_Average'),
        ('tissue_p', 10, 'P_Site_Average')) AS places(metric, page, key) USING (metric)
    UNION ALL
    SELECT trial_id, 5,
           unnest(['Max_' || fertilizer || '_N_lb_ac_applied',
                   'Min_' || fertilizer || '_N_lb_ac_applied', fertilizer || '_N_lb_ac_Reduction']),
           unnest([max_rate, min_rate, reduction])
    FROM reduced_inputs
    UNION ALL
    SELECT trial_id, 6, '${REPLICATE_PREFIX}' || plot__block || '_Total_Nitrate_lbs', avg(reading)
    FROM plot_readings JOIN (SELECT DISTINCT plot__id, plot__block FROM plots) ON plot_id = plot__id
    WHERE metric = 'soil_nitrate' AND product IS NOT NULL AND regime IS NOT NULL AND plot__block > 0
    GROUP BY trial_id, plot__block
)
SELECT *, NULL::VARCHAR AS text_value FROM numbers WHERE isfinite(value)
UNION ALL
SELECT experiment__id, 1, name, NULL, value
FROM (UNPIVOT first_plots ON experiment__name, experiment__grower_full_name, location__county,
                             location__state, protocol__crop)
