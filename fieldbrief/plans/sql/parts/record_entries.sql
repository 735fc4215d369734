-- uses: current_records
-- One row per key of a current record, with its number, and its arm or replicate.
WITH members AS (
    SELECT trial_id, page, member.key AS record_key,
           regexp_replace(member.value ->> '$', '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
               AS text
    FROM current_records, json_each(object) AS member
), arm_keys AS (
    SELECT record_key, split_part(record_key, ':', 1) AS product, regime_label, regime,
           product || ': ' || regime_label AS arm, substr(record_key, length(arm) + 2) AS arm_metric
    FROM (SELECT DISTINCT record_key FROM members), regime_aliases
    WHERE product != ''
      AND (record_key = arm OR starts_with(record_key, arm || '_') AND arm_metric != '')
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY length(regime_label) DESC) = 1
)
SELECT *,
       CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
       regexp_extract(record_key, '(?s)^${REPLICATE_PREFIX}([1-9][0-9]{0,8})_(.+)',
                      ['no', 'metric']) AS part,
       if(product IS NULL, try_cast(part['no'] AS INTEGER), NULL) AS replicate_no,
       if(replicate_no IS NULL, NULL, part['metric']) AS replicate_metric
FROM members LEFT JOIN arm_keys USING (record_key)
