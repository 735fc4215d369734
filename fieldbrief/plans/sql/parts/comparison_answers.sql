-- uses: comparison_inputs, saved_averages, publish_regional_benchmarks
-- The stand-in's answers with the saved setup-page benchmarks, and with the computed ones.
WITH saved AS (
    SELECT state, crop, page, json_group_object(metric, json_value)::VARCHAR AS benchmark
    FROM saved_averages
    GROUP BY ALL
), benchmarks AS (
    SELECT 'saved' AS setup, * FROM saved
    UNION ALL
    SELECT 'computed', * FROM saved WHERE page != 1
    UNION ALL
    SELECT 'computed', state, crop, 1, '{"full": 0, "reduced": 0, "percent": 0}'
    FROM publish_regional_benchmarks
)
SELECT setup, trial_id, page, record_id,
       CASE WHEN benchmark IS NULL THEN 'no_benchmark'
            WHEN trial_slots IS NULL THEN 'bad_template'
            WHEN trial_json IS NULL THEN 'bad_record'
            ELSE 'ok' END AS status,
       (len(split(template || repeat(trial_json, trial_slots) || repeat(benchmark, benchmark_slots),
                  ':')) - 1)::VARCHAR AS summary
FROM (SELECT *, unnest(['saved', 'computed']) AS setup FROM comparison_inputs)
LEFT JOIN benchmarks USING (setup, state, crop, page)
