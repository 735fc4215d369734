-- uses: ingest_page_facts
WITH means AS (
    SELECT trial_id, product, regime, page || ' ' || metric AS cell,
           if(abs(avg(value)) < 1e-9, 0, avg(value)) AS mean
    FROM ingest_page_facts
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT trial_id, product, regime,
       max(mean) FILTER (cell = '5 N_Total_lb_ac') AS n_total,
       max(mean) FILTER (cell = '5 P_Total_lb_ac') AS p_total,
       max(mean) FILTER (cell = '5 K_Total_lb_ac') AS k_total,
       max(mean) FILTER (cell = '5 S_Total_lb_ac') AS s_total,
       max(mean) FILTER (cell = '5 N_Diff_from_Full') AS n_diff,
       max(mean) FILTER (cell = '5 N_Percent_Diff') AS n_diff_pct,
       max(mean) FILTER (cell = '7 stand') AS stand,
       max(mean) FILTER (cell = '9 Fresh_Weight_Diff_g') AS weight_diff,
       max(mean) FILTER (cell = '9 Percent_Diff') AS weight_diff_pct,
       max(mean) FILTER (cell = '10 N_Percent') AS tissue_n,
       max(mean) FILTER (cell = '10 P_Percent') AS tissue_p,
       max(mean) FILTER (cell = '16 yield') AS grain_yield,
       max(mean) FILTER (cell = '16 moisture') AS moisture
FROM means
GROUP BY ALL
