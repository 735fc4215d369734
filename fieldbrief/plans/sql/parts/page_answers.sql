-- uses: current_records, page_setups
-- The stand-in model counts the prompt's colons: those of the template, less those of the inputs
-- that are replaced, plus those of the new inputs and their keys.
WITH setups AS (
    SELECT page, config_status,
           coalesce(json_keys(limits.object) != [], false) AS has_limits,
           concat(json(prompt.object), '::', metadata.object -> 'column_metadata',
                  if(has_limits, ':' || json(limits.object), '')) AS added,
           concat(':' || (inputs -> 'page_data'), ':' || (inputs -> 'column_metadata'),
                  if(has_limits, ':' || (inputs -> 'key_metrics_threshold_info'), '')) AS removed
    FROM page_setups
)
SELECT trial_id, page, record_id,
       CASE WHEN config_status = 'no_input_data' THEN 'bad_template'
            WHEN config_status IS DISTINCT FROM 'ok' THEN 'bad_config'
            WHEN object IS NULL THEN 'bad_record'
            ELSE 'ok' END AS status,
       if(status = 'ok', len(split(added || object, ':')) - len(split(removed, ':')), NULL)::VARCHAR
           AS summary
FROM current_records LEFT JOIN setups USING (page)
