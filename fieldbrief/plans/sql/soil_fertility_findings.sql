-- uses: record_entries, trial_cohorts, saved_averages, label_ratings
WITH gaps AS (
    SELECT trial_id, record_key, number - regional_value AS gap,
           100 * if(abs(gap) < 1e-9, 0, gap) / regional_value AS pct_gap,
           max(abs(pct_gap)) OVER (PARTITION BY trial_id) - abs(pct_gap) < 1e-9 AS is_largest
    FROM record_entries
    JOIN trial_cohorts USING (trial_id)
    JOIN saved_averages USING (state, crop, page)
    WHERE page = 3 AND metric = 'Regional_Avg_' || record_key
      AND number IS NOT NULL AND regional_value != 0
), weakest AS (
    SELECT DISTINCT ON (trial_id) trial_id, if(score IS NULL, NULL, nutrient) AS weakest_nutrient,
           score AS weakest_score
    FROM (SELECT *, min(score) OVER (PARTITION BY trial_id) AS lowest FROM label_ratings)
    WHERE lowest IS NULL OR score - lowest < 1e-9
    ORDER BY instr('NPKS', nutrient)
)
SELECT trial_id, count(gap) AS compared, count(*) FILTER (gap >= 1e-9) AS above_region,
       min(record_key) FILTER (is_largest) AS largest_key,
       arg_min(pct_gap, record_key) FILTER (is_largest) AS largest_pct_gap,
       weakest_nutrient, weakest_score
FROM weakest LEFT JOIN gaps USING (trial_id)
GROUP BY ALL
