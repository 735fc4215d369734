-- uses: figure_sources, record_entries, saved_averages, trial_cohorts
WITH held AS (
    SELECT DISTINCT source, id, figure FROM figure_sources
), quoted AS (
    SELECT file_id, figure, trial_id, page, count(*) AS mentions,
           0.5 * pow(10, -length(any_value(fraction))) + 1e-9 AS slack
    FROM saved_texts JOIN figure_sources ON source = 'text' AND id = file_id::VARCHAR
    WHERE kind = 'comparison'
    GROUP BY file_id, figure, trial_id, page
), gaps AS (
    SELECT trial_id, page,
           unnest([abs(number - regional_value),
                   100 * abs(number - regional_value) / nullif(abs(regional_value), 0)]) AS gap
    FROM record_entries JOIN trial_cohorts USING (trial_id)
    JOIN saved_averages USING (state, crop, page)
), derived AS (
    SELECT DISTINCT file_id, figure, true AS is_derivable
    FROM quoted JOIN gaps USING (trial_id, page)
    WHERE abs(gap - try_cast(figure AS DOUBLE)) <= slack
), placed AS (
    SELECT quoted.*, is_derivable, record_id::VARCHAR AS record,
           state || '/' || crop || '/page' || page || '_comparative_metrics.json' AS benchmark,
           own.object IS NULL OR regional.object IS NULL AS is_unchecked
    FROM quoted
    LEFT JOIN derived USING (file_id, figure)
    LEFT JOIN current_records AS own USING (trial_id, page)
    LEFT JOIN trial_cohorts USING (trial_id)
    LEFT JOIN saved_benchmarks AS regional USING (state, crop, page)
)
SELECT file_id, placed.figure, trial_id, page, mentions,
       coalesce(own.source, regional.source,
                CASE WHEN is_unchecked THEN 'unchecked' WHEN is_derivable THEN 'derivable'
                     ELSE 'unsupported' END) AS origin
FROM placed
LEFT JOIN (FROM held WHERE source = 'record') AS own
       ON own.id = record AND own.figure = placed.figure
LEFT JOIN (FROM held WHERE source = 'benchmark') AS regional
       ON regional.id = benchmark AND regional.figure = placed.figure
