SELECT file_id,
       CASE WHEN length(content) > 8000 THEN 'failed'
            WHEN regexp_full_match(content, '[\s\v\x{85}\pZ]*') THEN 'empty_response'
            ELSE 'ok' END AS status,
       if(status = 'ok', sha256(content), NULL) AS reply,
       if(status = 'failed', 'prompt too long', NULL) AS error
FROM summary_files
