-- uses: trial_cohorts, saved_benchmarks
WITH waiting AS (
    SELECT trial_id, page, coalesce(state, '') AS state, coalesce(crop, '') AS crop,
           CASE WHEN trial_cohorts.state IS NULL THEN 'no_cohort'
                WHEN skeleton IS NULL THEN 'no_file'
                WHEN object IS NULL THEN 'bad_json'
                WHEN json_keys(object) = [] THEN 'empty' END AS reason
    FROM (SELECT DISTINCT trial_id, page FROM page_records)
    LEFT JOIN trial_cohorts USING (trial_id)
    LEFT JOIN saved_benchmarks USING (state, crop, page)
)
SELECT state, crop, page, reason, count(*) AS trials, min(trial_id) AS first_trial_id
FROM waiting
WHERE reason IS NOT NULL
GROUP BY ALL
