SELECT state, crop, plot_rows,
       if(isfinite(full_n), full_n, NULL) AS avg_full_rate_n_applied,
       if(isfinite(reduced_n), reduced_n, NULL) AS avg_reduced_rate_n_applied,
       if(isfinite(cut), cut, NULL) AS avg_percent_of_n_reduced
FROM (SELECT location__state AS state, protocol__crop AS crop, count(*) AS plot_rows,
             avg(experiment__fertilizer_total_n_lba_pos_ctl_avg) AS full_n,
             avg(experiment__fertilizer_total_n_lba_neg_ctl_avg) AS reduced_n,
             avg(experiment__fertilizer_n_lba_percent_diff_of_full) AS cut
      FROM plots
      GROUP BY ALL)
WHERE state IS NOT NULL AND crop IS NOT NULL
