-- uses: product_margins
SELECT DISTINCT ON (trial_id, metric) *
FROM (SELECT trial_id, metric, product, arm_mean AS product_mean, control_mean, margin
      FROM product_margins
      WHERE regime = 'reduced' AND metric IN ('fresh_weight', 'yield') AND margin IS NOT NULL
      QUALIFY max(arm_mean) OVER (PARTITION BY trial_id, metric) - arm_mean < 1e-9)
ORDER BY product
