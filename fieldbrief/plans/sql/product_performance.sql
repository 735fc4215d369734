-- uses: product_margins, trial_cohorts
WITH scoped AS (
    SELECT *, unnest(['state', 'crop', 'network']) AS scope
    FROM product_margins JOIN trial_cohorts USING (trial_id)
    WHERE regime = 'reduced' AND metric = 'yield' AND margin IS NOT NULL
)
SELECT product, scope, if(scope = 'network', 'ALL', crop) AS crop,
       if(scope = 'state', state, 'ALL') AS state, count(*) AS trials,
       count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
       avg(margin) AS mean_margin, stddev_samp(margin) AS sd_margin
FROM scoped
GROUP BY ALL
