SELECT state, crop, regexp_extract(file_name, '[0-9]+')::INTEGER AS page,
       regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
       CASE WHEN json_valid(content) AND regexp_matches(skeleton, '^\s*\{')
                 AND NOT regexp_matches(skeleton, '(?i),\s*[}\]]|nan|inf')
            THEN content END AS object
FROM comparative_files
WHERE regexp_full_match(file_name, 'page[1-9][0-9]{0,8}_comparative_metrics\.json')
