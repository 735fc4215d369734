WITH first_calls AS (
    SELECT request_id, route, body,
           coalesce(error, if(http_status = 200, NULL, 'bad status')) AS failure
    FROM model_calls
    QUALIFY row_number() OVER (PARTITION BY request_id, route ORDER BY called_at, call_id) = 1
), routed AS (
    SELECT request_id, one.body AS first_body, two.body AS second_body, two.failure,
           coalesce(if(one.failure IS NULL, one.route, NULL),
                    if(two.failure IS NULL, two.route, NULL)) AS backend
    FROM (SELECT DISTINCT request_id FROM model_calls)
    LEFT JOIN (FROM first_calls WHERE route = 'primary') AS one USING (request_id)
    LEFT JOIN (FROM first_calls WHERE route = 'fallback') AS two USING (request_id)
)
SELECT request_id, if(backend = 'primary', 1, 2) AS attempts,
       if(backend IS NULL, 'failed', 'ok') AS status, backend,
       CASE backend WHEN 'primary' THEN first_body WHEN 'fallback' THEN second_body END AS body,
       if(backend IS NULL, coalesce(failure, 'no reply'), NULL) AS error
FROM routed
