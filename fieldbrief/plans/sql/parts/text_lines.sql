-- uses: saved_texts
SELECT *,
       CASE lower(regexp_replace(line, '[^A-Za-z]', '', 'g'))
           WHEN 'groundtruth' THEN 'ground_truth'
           WHEN 'technicalunderstanding' THEN 'technical_understanding'
           WHEN 'salestakeaway' THEN 'sales_takeaway'
       END AS heading
FROM (SELECT file_id, trial_id, kind, page, file_name, unnest(split(text, chr(10))) AS line,
             generate_subscripts(split(text, chr(10)), 1) AS line_no
      FROM saved_texts)
