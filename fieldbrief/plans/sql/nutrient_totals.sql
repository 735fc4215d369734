-- uses: fertilizer_passes
WITH totals AS (
    SELECT trial_id, product, regime,
           sum(if(nutrient = 'N', rate, 0)) AS n_total, sum(if(nutrient = 'P', rate, 0)) AS p_total,
           sum(if(nutrient = 'K', rate, 0)) AS k_total, sum(if(nutrient = 'S', rate, 0)) AS s_total
    FROM fertilizer_passes
    GROUP BY ALL
), greatest AS (
    SELECT trial_id, product, regime, fertilizer AS main_n_source,
           string_agg(DISTINCT timing, ',' ORDER BY timing) AS timings
    FROM fertilizer_passes
    WHERE nutrient = 'N' AND fertilizer IS NOT NULL
    GROUP BY trial_id, product, regime, fertilizer
    QUALIFY max(sum(rate)) OVER (PARTITION BY trial_id, product, regime) - sum(rate) < 1e-9
)
SELECT DISTINCT ON (trial_id, product, regime) *
FROM totals LEFT JOIN greatest USING (trial_id, product, regime)
ORDER BY main_n_source
