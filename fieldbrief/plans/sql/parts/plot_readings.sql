-- One row per distinct plot and finite reading.
SELECT plot__id AS plot_id, experiment__id AS trial_id, location__state AS state,
       protocol__crop AS crop, treatment__product AS product, regime, plot__loaded_at AS loaded_at,
       substr(name, length('reading__') + 1) AS metric, reading
FROM (UNPIVOT (SELECT DISTINCT ON (plot__id) * FROM plots) ON COLUMNS('^reading__')
      INTO NAME name VALUE reading)
LEFT JOIN regime_aliases ON regime_label = treatment__regime_label
WHERE isfinite(reading)
