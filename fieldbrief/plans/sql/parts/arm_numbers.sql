-- uses: record_entries
SELECT trial_id, page, product, regime, if(arm_metric = 'yeild', 'yield', arm_metric) AS metric,
       avg(number) AS number
FROM record_entries
WHERE product IS NOT NULL AND number IS NOT NULL
GROUP BY ALL
