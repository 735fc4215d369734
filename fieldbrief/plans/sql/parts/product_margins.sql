-- uses: arm_means
SELECT trial_id, arm.product, regime, metric, arm.arm_mean, control.arm_mean AS control_mean,
       arm.arm_mean - control.arm_mean AS raw_margin,
       if(abs(raw_margin) < 1e-9, 0, raw_margin) AS margin
FROM arm_means AS arm
LEFT JOIN (FROM arm_means WHERE product = 'NTC') AS control USING (trial_id, regime, metric)
WHERE arm.product != 'NTC'
