-- uses: ingest_page_facts, record_entries
WITH ids AS (
    SELECT trial_id, page, replicate_no, text AS replicate_id
    FROM record_entries
    WHERE replicate_metric = 'ID' AND text NOT IN ('', 'N/A', 'No Rating')
)
SELECT trial_id, page, replicate_no, replicate_id, metric, value, parse_status
FROM ingest_page_facts LEFT JOIN ids USING (trial_id, page, replicate_no)
WHERE replicate_no IS NOT NULL AND metric != 'ID'
