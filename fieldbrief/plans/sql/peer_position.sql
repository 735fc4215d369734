-- uses: trial_means, trial_cohorts
WITH scores AS (
    SELECT trial_id,
           max(trial_mean) FILTER (metric = 'yield') AS grain,
           grain / max(trial_mean) FILTER (metric = 'n_rate' AND trial_mean > 0) AS efficiency,
           max(trial_mean) FILTER (metric = 'soil_nitrate') AS soil
    FROM trial_means
    GROUP BY trial_id
), votes AS (
    SELECT *, avg(score) OVER (PARTITION BY state, crop, name) AS mean,
           if(mean > 0, 100 * (score - mean) / mean, NULL) AS gap,
           sign(gap) * (abs(gap) - 5 >= 1e-9)::INTEGER AS vote,
           ['Below Average', 'In Line', 'Above Average'][vote + 2] AS place
    FROM (UNPIVOT scores ON grain, efficiency, soil INTO NAME name VALUE score)
    JOIN trial_cohorts USING (trial_id)
)
SELECT trial_id, state, crop,
       max(place) FILTER (name = 'grain') AS yield_position,
       max(place) FILTER (name = 'efficiency') AS efficiency_position,
       max(place) FILTER (name = 'soil') AS soil_position,
       ['Below Average', 'In Line', 'Above Average'][sign(coalesce(sum(vote), 0)) + 2] AS overall
FROM votes
GROUP BY ALL
