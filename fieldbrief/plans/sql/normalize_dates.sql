-- uses: record_entries
WITH parsed AS (
    SELECT trial_id, page, record_key,
           CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}')
                THEN try_strptime(text, '%m/%d/%Y')::DATE END AS by_number,
           CASE WHEN regexp_full_match(text, '[A-Za-z]+ [0-9]{1,2}, [1-9][0-9]{3}')
                THEN try_strptime(text, '%B %d, %Y')::DATE END AS by_name
    FROM record_entries
    WHERE (page, record_key) IN (
        (1, 'experiment__planting_date'), (1, 'experiment__fertilizer_reduction_dates'),
        (6, '${SOIL_TEST_DATE_KEY}'), (6, 'Results Received'))
)
SELECT trial_id, page, record_key,
       CASE WHEN by_number IS NOT NULL THEN 'numeric'
            WHEN by_name IS NOT NULL THEN 'written'
            ELSE 'none' END AS date_form,
       coalesce(by_number, by_name) AS parsed_date
FROM parsed
