-- The files that each page folder's configuration uses, and what is wrong with them.
WITH files AS (
    SELECT file_path, content, regexp_extract(file_path, '[0-9]+')::INTEGER AS page,
           'page' || page || '/page' || page || '_' AS prefix,
           if(starts_with(file_path, prefix), substr(file_path, length(prefix) + 1), '') AS role,
           regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
           CASE WHEN json_valid(content) AND regexp_matches(skeleton, '^\s*\{')
                     AND NOT regexp_matches(skeleton, '(?i),\s*[}\]]|nan|inf')
                THEN content END AS object
    FROM config_files
    WHERE regexp_matches(file_path, '^page[1-9][0-9]{0,8}/')
), folders AS (
    SELECT page,
           first(files) FILTER (role = 'prompt.json') AS prompt,
           first(files) FILTER (role = 'column_metadata.json') AS metadata,
           coalesce(first(files) FILTER (role = 'metrics_threshold.json'),
                    first(files) FILTER (role = 'metrics.json')) AS limits
    FROM files
    GROUP BY page
)
SELECT *,
       prompt.object -> '$.instructions_and_output_structure.input_data' AS inputs,
       CASE WHEN prompt IS NULL OR metadata IS NULL THEN 'missing_file'
            WHEN prompt.object IS NULL OR metadata.object IS NULL
                 OR limits IS NOT NULL AND limits.object IS NULL THEN 'bad_json'
            WHEN json_keys(prompt.object) = [] THEN 'empty_prompt'
            WHEN json_type(inputs) IS DISTINCT FROM 'OBJECT' THEN 'no_input_data'
            ELSE 'ok' END AS config_status
FROM folders
