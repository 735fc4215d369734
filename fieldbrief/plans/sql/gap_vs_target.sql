-- uses: arm_means
WITH gaps AS (
    SELECT *, arm_mean - target_stand AS gap
    FROM arm_means JOIN trials USING (trial_id)
    WHERE metric = 'stand' AND isfinite(target_stand) AND target_stand > 0
)
SELECT trial_id, product, regime, arm_mean AS arm_stand, 100 * gap / target_stand AS arm_pct_gap,
       100 * avg(gap) OVER field / target_stand AS trial_pct_gap,
       bool_and(gap <= -1e-9) OVER field AS field_wide
FROM gaps
WINDOW field AS (PARTITION BY trial_id)
