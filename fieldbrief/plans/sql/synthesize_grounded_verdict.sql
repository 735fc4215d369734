-- uses: report_contexts, peer_position, peer_outliers
WITH standings AS (
    SELECT trial_id, context, coalesce(overall, 'Unknown') AS overall,
           coalesce(string_agg(metric || ' ' || side, '; ' ORDER BY metric), 'none') AS outliers
    FROM report_contexts
    LEFT JOIN peer_position USING (trial_id)
    LEFT JOIN peer_outliers USING (trial_id)
    WHERE kind = 'comparison' AND style = 'comparison_verdict' AND status = 'ok'
    GROUP BY ALL
)
SELECT trial_id, overall, outliers,
       sha256(context || e'\n\nOverall: ' || overall || e'\nOutliers: ' || outliers) AS report
FROM standings
