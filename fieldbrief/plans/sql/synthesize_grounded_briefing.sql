-- uses: report_contexts, trial_fact_sheet
WITH sheets AS (
    SELECT *,
           [if(isfinite(size), regexp_replace(printf('%.2f', size + sign(size) * 1e-8),
                                              '^-0[.]00$', '0.00'), NULL)
            FOR size IN [full_rate, reduced_rate, n_diff, n_diff_pct, control_yield, treated_yield,
                         yield_gap, stand, fresh_weight, tissue_n, soil_nitrate, soil_ph]] AS sizes
    FROM trial_fact_sheet
)
SELECT trial_id, style,
       concat_ws(chr(10), 'Facts:', 'trial_name: ' || trial_name, 'grower: ' || grower,
                 'field_name: ' || field_name, 'county: ' || county, 'state: ' || state,
                 'crop: ' || crop, 'planting_date: ' || planting_date, 'full_rate: ' || sizes[1],
                 'reduced_rate: ' || sizes[2], 'n_diff: ' || sizes[3], 'n_diff_pct: ' || sizes[4],
                 'arms: ' || arms, 'control_yield: ' || sizes[5], 'treated_yield: ' || sizes[6],
                 'yield_gap: ' || sizes[7], 'stand: ' || sizes[8], 'fresh_weight: ' || sizes[9],
                 'tissue_n: ' || sizes[10], 'soil_nitrate: ' || sizes[11], 'soil_ph: ' || sizes[12])
           AS facts,
       sha256(context || e'\n\n' || facts) AS report
FROM report_contexts LEFT JOIN sheets USING (trial_id)
WHERE kind = 'page' AND style IN ('briefing', 'quantified') AND status = 'ok'
