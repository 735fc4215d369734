-- uses: current_records, record_entries
SELECT trial_id, nutrient,
       max(number) FILTER (record_key = 'Overall ' || nutrient || ' Rating Score') AS score,
       CASE WHEN score < 3 THEN 'Low' WHEN score < 4 THEN 'Medium' WHEN score >= 4 THEN 'High'
            ELSE 'No Rating' END AS rating,
       max(text) FILTER (record_key = 'Overall ' || nutrient || ' Rating Text') AS lab_rating,
       rating IS NOT DISTINCT FROM lab_rating AS agrees
FROM (SELECT trial_id, page, unnest(['N', 'P', 'K', 'S']) AS nutrient
      FROM current_records
      WHERE page = 3 AND object IS NOT NULL)
LEFT JOIN record_entries USING (trial_id, page)
GROUP BY trial_id, nutrient
