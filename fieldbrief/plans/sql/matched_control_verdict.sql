-- uses: product_margins
SELECT trial_id, product, regime, metric, margin,
       CASE sign(margin * direction) WHEN 1 THEN 'better' WHEN -1 THEN 'worse' WHEN 0 THEN 'equal'
            ELSE 'no_control' END AS verdict
FROM product_margins JOIN metric_catalog USING (metric)
