-- uses: ingest_page_facts
WITH counts AS (
    SELECT page, metric, count(DISTINCT trial_id) AS trials, count(value) AS numbers,
           count(*) FILTER (parse_status = 'missing') AS missing, count(text_value) AS texts,
           min(value) AS lowest, max(value) AS highest
    FROM ingest_page_facts
    GROUP BY ALL
), commonest AS (
    SELECT page, metric, text_value AS commonest_text
    FROM ingest_page_facts
    WHERE text_value IS NOT NULL
    GROUP BY page, metric, text_value
    QUALIFY row_number() OVER (PARTITION BY page, metric ORDER BY count(*) DESC, text_value) = 1
)
SELECT * FROM counts LEFT JOIN commonest USING (page, metric)
