-- uses: saved_texts, split_sections
WITH sections AS (
    SELECT saved.trial_id, style, saved.page, file_name, section_no, body,
           body != '' AND list_contains(dropped_sections, section) IS NOT TRUE AS is_kept
    FROM saved_texts AS saved
    JOIN report_styles USING (kind)
    LEFT JOIN split_sections USING (file_id)
), pieces AS (
    SELECT trial_id, style, page, file_name,
           coalesce(string_agg(body, e'\n\n' ORDER BY section_no) FILTER (is_kept), '') AS piece,
           count(*) FILTER (is_kept) AS kept, sum(length(body)) FILTER (NOT is_kept) AS dropped
    FROM sections
    GROUP BY ALL
)
SELECT trial_id, style,
       string_agg(piece, e'\n\n=== END OF PAGE SUMMARY ===\n\n' ORDER BY page, file_name)
           AS context,
       sum(kept)::BIGINT AS kept_sections, coalesce(sum(dropped), 0)::BIGINT AS dropped_chars
FROM pieces
GROUP BY ALL
