-- uses: arm_numbers, trial_cohorts
WITH arms AS (
    SELECT trial_id, product, regime,
           max(number) FILTER (metric = 'Fresh_Weight_Diff_g') AS gain,
           max(number) FILTER (metric = 'Percent_Diff') AS pct
    FROM arm_numbers
    WHERE page = 9
    GROUP BY ALL
    HAVING gain IS NOT NULL
), vigor AS (
    SELECT trial_id, max(gain) AS max_gain,
           min({product: product, regime: regime, pct: pct}) FILTER (highest - gain < 1e-9) AS top,
           max(gain) FILTER (regime = 'reduced' AND product != 'NTC')
               - max(gain) FILTER (regime = 'reduced' AND product = 'NTC') AS product_margin
    FROM (SELECT *, max(gain) OVER (PARTITION BY trial_id) AS highest FROM arms)
    GROUP BY trial_id
)
SELECT trial_id, top.product AS top_product, top.regime AS top_regime, max_gain, top.pct AS top_pct,
       if(state IS NULL, NULL, max_gain - avg(max_gain) OVER (PARTITION BY state, crop))
           AS region_margin,
       product_margin
FROM vigor LEFT JOIN trial_cohorts USING (trial_id)
