SELECT *
FROM (SELECT DISTINCT ON (application_id) * FROM fertilizer_applications)
JOIN regime_aliases USING (regime_label)
WHERE product IS NOT NULL AND isfinite(rate)
