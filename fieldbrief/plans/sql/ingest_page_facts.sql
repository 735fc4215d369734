-- uses: record_entries
SELECT trial_id, page, record_key, product, regime, replicate_no,
       CASE arm_metric WHEN '' THEN 'stand' WHEN 'yeild' THEN 'yield'
            ELSE coalesce(arm_metric, replicate_metric, record_key) END AS metric,
       number AS value,
       if(number IS NULL AND text NOT IN ('', 'N/A', 'No Rating'), text, NULL) AS text_value,
       CASE WHEN number IS NOT NULL THEN 'number'
            WHEN text_value IS NOT NULL THEN 'text'
            ELSE 'missing' END AS parse_status
FROM record_entries
