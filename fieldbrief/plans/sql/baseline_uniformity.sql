-- uses: nutrient_totals
SELECT trial_id, count(*) AS arms,
       max(p_total) - min(p_total) < 1e-9 AS p_uniform,
       max(k_total) - min(k_total) < 1e-9 AS k_uniform,
       max(s_total) - min(s_total) < 1e-9 AS s_uniform,
       p_uniform AND k_uniform AND s_uniform AS is_isolated
FROM nutrient_totals
GROUP BY trial_id
