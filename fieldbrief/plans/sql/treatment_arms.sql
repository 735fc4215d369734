-- uses: record_entries
SELECT trial_id, product, regime, product = 'NTC' AS is_control, count(DISTINCT page) AS pages,
       min(page) AS first_page, count(DISTINCT regime_label) AS spellings
FROM record_entries
WHERE product IS NOT NULL
GROUP BY ALL
