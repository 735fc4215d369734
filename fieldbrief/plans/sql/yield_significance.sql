-- uses: arm_means
-- SQL has no t distribution, so is_significant is checked by a test of its own.
WITH replicates AS (
    SELECT *, variance / readings AS noise FROM arm_means WHERE metric = 'yield' AND readings > 1
), pairs AS (
    SELECT trial_id, a.product, a.regime, a.readings AS arm_plots, c.readings AS control_plots,
           a.arm_mean - c.arm_mean AS gap, sqrt(a.noise + c.noise) AS error,
           a.noise ^ 2 / (a.readings - 1) + c.noise ^ 2 / (c.readings - 1) AS wobble
    FROM replicates AS a JOIN replicates AS c USING (trial_id)
    WHERE (c.product, c.regime) = ('NTC', 'full') AND (a.product, a.regime) != ('NTC', 'full')
)
SELECT trial_id, product, regime, arm_plots, control_plots, if(abs(gap) < 1e-9, 0, gap) AS diff,
       if(abs(error) < 1e-9, 0, error) AS std_error, diff / nullif(std_error, 0) AS t_stat,
       nullif(std_error, 0) ^ 4 / wobble AS dof
FROM pairs
