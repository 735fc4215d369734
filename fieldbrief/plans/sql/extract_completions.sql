WITH calls AS (
    SELECT DISTINCT ON (call_id) *,
           regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
           CASE WHEN json_valid(body) AND regexp_matches(skeleton, '^\s*\{')
                     AND NOT regexp_matches(skeleton, '(?i),\s*[}\]]|nan|inf')
                THEN body END AS object
    FROM model_calls
), candidates AS (
    SELECT *,
           [if(json_type(object, path) = 'VARCHAR', json_extract_string(object, path), '')
            FOR path IN ['$.choices[0].message.content', '$.predictions[0].content', '$.output']]
               || [body] AS found,
           [regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') FOR text IN found]
               AS texts
    FROM calls
)
SELECT call_id, request_id,
       CASE WHEN error IS NOT NULL OR http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN object IS NULL THEN 'bad_json'
            WHEN texts[1] != '' THEN 'choices'
            WHEN route != 'fallback' THEN 'empty_response'
            WHEN texts[2] != '' THEN 'predictions'
            WHEN texts[3] != '' THEN 'output'
            ELSE 'unknown_shape' END AS outcome,
       texts[list_position(['choices', 'predictions', 'output', 'unknown_shape'], outcome)]
           AS answer
FROM candidates
