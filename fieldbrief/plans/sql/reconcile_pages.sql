-- uses: record_entries, arm_numbers
WITH checks (check_name, page, record_key, allowance) AS (
    VALUES ('nitrate', 3, 'Nitrate (lbs)', 0.1),
           ('tissue_n', 10, 'N_Site_Average', 0.05),
           ('full_rate', 1, 'experiment__fertilizer_total_n_lba_pos_ctl_avg', 0.5)
), details AS (
    SELECT trial_id, 'nitrate' AS check_name, number FROM record_entries
    WHERE page = 6 AND replicate_metric = 'Total_Nitrate_lbs'
    UNION ALL
    SELECT trial_id, 'tissue_n', number FROM arm_numbers WHERE page = 10 AND metric = 'N_Percent'
    UNION ALL
    SELECT trial_id, 'full_rate', number FROM arm_numbers
    WHERE page = 5 AND metric = 'N_Total_lb_ac' AND product = 'NTC' AND regime = 'full'
)
SELECT trial_id, check_name, entry.number AS stated, avg(details.number) AS derived,
       abs(stated - derived) <= allowance + 1e-9 AS agrees
FROM record_entries AS entry
JOIN checks USING (page, record_key)
JOIN details USING (trial_id, check_name)
GROUP BY trial_id, check_name, entry.number, allowance
HAVING agrees IS NOT NULL
