-- uses: current_records, arm_numbers, trial_cohorts
WITH programs AS (
    SELECT trial_id,
           max(number) FILTER (metric = 'N_Total_lb_ac' AND product = 'NTC' AND regime = 'full')
               AS full_n,
           max(number) FILTER (metric = 'N_Total_lb_ac' AND product = 'NTC' AND regime = 'reduced')
               AS reduced_n,
           100 * (reduced_n - full_n) / nullif(full_n, 0) AS cut_pct,
           list(number) FILTER (metric = 'P_Total_lb_ac') AS p,
           list(number) FILTER (metric = 'K_Total_lb_ac') AS k,
           list(number) FILTER (metric = 'S_Total_lb_ac') AS s
    FROM current_records LEFT JOIN arm_numbers USING (trial_id, page)
    WHERE page = 5 AND object IS NOT NULL
    GROUP BY trial_id
), regions AS (
    SELECT state, crop, avg(cut_pct) AS usual_cut, avg(list_avg(p)) AS usual_p,
           avg(list_avg(k)) AS usual_k, avg(list_avg(s)) AS usual_s
    FROM programs JOIN trial_cohorts USING (trial_id)
    GROUP BY ALL
)
SELECT trial_id, full_n, reduced_n, cut_pct,
       CASE WHEN abs(cut_pct - usual_cut) < 1e-9 THEN 'equal'
            WHEN cut_pct < usual_cut THEN 'aggressive'
            WHEN cut_pct > usual_cut THEN 'conservative' END AS stance,
       list_avg(p) - usual_p AS p_gap,
       list_avg(k) - usual_k AS k_gap,
       list_avg(s) - usual_s AS s_gap,
       coalesce(list_max([list_max(x) - list_min(x) FOR x IN [p, k, s]]), 0) < 1e-9 AS is_isolated
FROM programs LEFT JOIN trial_cohorts USING (trial_id) LEFT JOIN regions USING (state, crop)
