WITH regions AS (
    SELECT location__state AS state, protocol__crop AS crop,
           avg(experiment__fertilizer_n_lba_percent_diff_of_full) AS regional_pct
    FROM plots
    WHERE isfinite(experiment__fertilizer_n_lba_percent_diff_of_full)
    GROUP BY ALL
), cuts AS (
    SELECT *, full_rate - reduced_rate + full_rate * regional_pct / 100 AS extra
    FROM trials JOIN regions USING (state, crop)
    WHERE isfinite(full_rate) AND full_rate > 0 AND isfinite(reduced_rate)
)
SELECT trial_id, state, crop, 100 * (reduced_rate - full_rate) / full_rate AS trial_pct,
       regional_pct, if(abs(extra) < 1e-9, 0, extra) AS extra_cut,
       CASE sign(extra_cut) WHEN 1 THEN 'aggressive' WHEN -1 THEN 'conservative' ELSE 'equal' END
           AS stance
FROM cuts
