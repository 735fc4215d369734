-- DuckDB accepts trailing commas, NaN and Infinity, so those are looked for outside of strings.
SELECT *,
       regexp_replace(record_json, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
       CASE WHEN json_valid(record_json) AND regexp_matches(skeleton, '^\s*\{')
                 AND NOT regexp_matches(skeleton, '(?i),\s*[}\]]|nan|inf')
            THEN record_json END AS object
FROM page_records
QUALIFY row_number() OVER (PARTITION BY trial_id, page ORDER BY record_id DESC) = 1
