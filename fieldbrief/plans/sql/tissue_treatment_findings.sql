-- uses: arm_numbers, trial_cohorts
WITH sites AS (
    SELECT trial_id, metric[1] AS nutrient, avg(number) AS site_mean,
           max(number) - min(number) AS spread,
           min({product: product, regime: regime}) FILTER (highest - number < 1e-9) AS top,
           avg(number) FILTER (regime = 'reduced' AND product != 'NTC')
               - max(number) FILTER (regime = 'full' AND product = 'NTC') AS reduced_vs_control
    FROM (SELECT *, max(number) OVER (PARTITION BY trial_id, metric) AS highest
          FROM arm_numbers
          WHERE page = 10 AND metric IN ('N_Percent', 'P_Percent'))
    GROUP BY trial_id, metric
)
SELECT trial_id, nutrient, site_mean, spread, top.product AS top_product, top.regime AS top_regime,
       reduced_vs_control,
       if(state IS NULL, NULL, 100 * (site_mean / nullif(avg(site_mean) OVER region, 0) - 1))
           AS region_pct_gap
FROM sites LEFT JOIN trial_cohorts USING (trial_id)
WINDOW region AS (PARTITION BY state, crop, nutrient)
