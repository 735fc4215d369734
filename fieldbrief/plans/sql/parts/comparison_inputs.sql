-- uses: current_records, trial_cohorts
-- Each record as a comparison shows it, with its template's slots; those are null if it is unsound.
WITH templates AS (
    SELECT page, template, coalesce(dropped_keys, []) AS dropped_keys,
           regexp_extract_all(template, '\{\{|\}\}|\{(?:trial|comparative)_data\}|[{}]') AS braces,
           if(list_has_any(braces, ['{', '}']), NULL, braces) AS slots
    FROM comparison_templates
), shown AS (
    SELECT trial_id, page, json_group_object(member.key, member.value)::VARCHAR AS trial_json
    FROM current_records LEFT JOIN templates USING (page), json_each(object) AS member
    WHERE list_contains(dropped_keys, member.key) IS NOT TRUE
    GROUP BY ALL
)
SELECT trial_id, page, record_id, state, crop, template,
       if(object IS NULL, NULL, coalesce(shown.trial_json, '{}')) AS trial_json,
       len([slot FOR slot IN slots IF slot = '{trial_data}']) AS trial_slots,
       len([slot FOR slot IN slots IF slot = '{comparative_data}']) AS benchmark_slots
FROM current_records
LEFT JOIN trial_cohorts USING (trial_id)
LEFT JOIN templates USING (page)
LEFT JOIN shown USING (trial_id, page)
