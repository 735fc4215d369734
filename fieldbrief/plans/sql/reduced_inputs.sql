-- uses: fertilizer_passes
WITH rates AS (
    SELECT trial_id, product, regime, source,
           sum(if(nutrient = 'N' AND fertilizer = source, rate, 0)) AS rate
    FROM fertilizer_passes
    JOIN (SELECT DISTINCT trial_id, fertilizer AS source
          FROM fertilizer_passes
          WHERE nutrient = 'N' AND fertilizer IS NOT NULL) USING (trial_id)
    GROUP BY ALL
)
SELECT trial_id, source AS fertilizer, max(rate) AS max_rate, min(rate) AS min_rate,
       if(abs(min_rate - max_rate) < 1e-9, 0, min_rate - max_rate) AS reduction,
       reduction < 0 AS is_reduced
FROM rates
GROUP BY trial_id, source
