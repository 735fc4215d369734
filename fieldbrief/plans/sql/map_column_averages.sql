SELECT state, crop, entry.key AS treatment, count(*) FILTER (isfinite(entry.value)) AS entries,
       avg(entry.value) FILTER (isfinite(entry.value)) AS mean_n_diff
FROM (SELECT location__state AS state, protocol__crop AS crop,
             unnest(map_entries(experiment__by_trt_avg_n_lba_diff_of_full)) AS entry
      FROM plots)
WHERE state IS NOT NULL AND crop IS NOT NULL
GROUP BY ALL
