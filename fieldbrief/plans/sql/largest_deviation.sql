-- uses: gap_vs_benchmark
SELECT DISTINCT ON (trial_id) *
FROM (SELECT trial_id, metric, trial_mean, regional_mean, pct_gap
      FROM gap_vs_benchmark
      QUALIFY max(abs(pct_gap)) OVER (PARTITION BY trial_id) - abs(pct_gap) < 1e-9)
ORDER BY metric
