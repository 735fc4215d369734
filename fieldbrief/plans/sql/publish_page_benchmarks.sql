-- uses: ingest_page_facts, trial_cohorts
WITH by_trial AS (
    SELECT trial_id, page, metric, avg(value) AS mean, max(value) AS highest,
           avg(value) FILTER (product = 'NTC' AND regime = 'full') AS control
    FROM ingest_page_facts
    WHERE parse_status = 'number'
    GROUP BY ALL
)
SELECT state, crop, page, metric, count(*) AS trials,
       if(abs(avg(mean)) < 1e-9, 0, avg(mean)) AS regional_mean,
       if(abs(avg(highest)) < 1e-9, 0, avg(highest)) AS mean_of_maxima,
       if(abs(avg(control)) < 1e-9, 0, avg(control)) AS control_mean
FROM by_trial JOIN trial_cohorts USING (trial_id)
GROUP BY ALL
