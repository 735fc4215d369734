-- uses: ingest_page_facts
SELECT * EXCLUDE (replicate_no) FROM ingest_page_facts WHERE product IS NOT NULL
