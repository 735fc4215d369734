-- uses: saved_texts, text_lines
WITH forms AS (
    SELECT file_id, (3 - count(DISTINCT heading))::INTEGER AS missing_sections,
           bool_or(regexp_matches(line, '^[ \t]*[-*•] ')) AS has_bullets
    FROM text_lines
    GROUP BY ALL
)
SELECT file_id, trial_id, kind, page, len(regexp_extract_all(text, '[^\s\v\x{85}\pZ]+')) AS words,
       (kind = 'comparison' AND (words < min_words OR words > max_words)) IS NOT TRUE AS length_ok,
       missing_sections, has_bullets,
       length_ok AND missing_sections = 0 AND NOT has_bullets AS passed
FROM saved_texts JOIN forms USING (file_id) LEFT JOIN comparison_templates USING (page)
