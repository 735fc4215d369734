-- uses: saved_benchmarks
SELECT state, crop, page, member.key AS metric, member.value AS json_value,
       regexp_replace(member.value ->> '$', '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS text,
       CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS regional_value
FROM saved_benchmarks, json_each(object) AS member
QUALIFY row_number() OVER (PARTITION BY state, crop, page, member.key ORDER BY member.id DESC) = 1
