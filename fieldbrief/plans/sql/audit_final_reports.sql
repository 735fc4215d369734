-- uses: figure_sources
WITH reports AS (
    SELECT DISTINCT call_id, trial_id
    FROM model_calls JOIN extract_completions USING (call_id)
    WHERE kind = 'report' AND outcome IN ('choices', 'predictions', 'output')
), quoted AS (
    SELECT DISTINCT try_cast(id AS BIGINT) AS call_id, figure
    FROM figure_sources WHERE source = 'reply'
), given AS (
    SELECT DISTINCT trial_id, figure, true AS is_given
    FROM saved_texts JOIN figure_sources ON source = 'text' AND id = file_id::VARCHAR
), audits AS (
    SELECT call_id, trial_id,
           (SELECT count(*) FROM saved_texts WHERE trial_id = reports.trial_id) AS source_files,
           count(figure) AS figures, count(figure) FILTER (is_given IS NULL) AS unsupported,
           coalesce(string_agg(figure, '|' ORDER BY figure) FILTER (is_given IS NULL), '')
               AS unsupported_figures
    FROM reports LEFT JOIN quoted USING (call_id) LEFT JOIN given USING (trial_id, figure)
    GROUP BY call_id, trial_id
)
SELECT *, CASE WHEN source_files = 0 THEN 'no_source' WHEN unsupported > 0 THEN 'unsupported'
               ELSE 'grounded' END AS verdict
FROM audits
