-- uses: product_margins
WITH drops AS (
    SELECT trial_id, metric, high.arm_mean - low.arm_mean AS raw,
           if(abs(raw) < 1e-9, 0, raw) AS size
    FROM (FROM arm_means WHERE product = 'NTC' AND regime = 'full') AS high
    JOIN (FROM arm_means WHERE product = 'NTC' AND regime = 'reduced') AS low
    USING (trial_id, metric)
), means AS (
    SELECT product, crop, count(*) AS trials, count(*) FILTER (margin - loss > -1e-9) AS yield_held,
           avg(cut) AS mean_cut, if(abs(avg(loss)) < 1e-9, 0, avg(loss)) AS mean_loss,
           if(abs(avg(margin)) < 1e-9, 0, avg(margin)) AS mean_gain
    FROM product_margins
    JOIN (SELECT trial_id, size AS cut FROM drops WHERE metric = 'n_rate') USING (trial_id)
    JOIN (SELECT trial_id, size AS loss FROM drops WHERE metric = 'yield') USING (trial_id)
    JOIN trials USING (trial_id)
    WHERE metric = 'yield' AND regime = 'reduced' AND margin IS NOT NULL AND cut > 0
      AND crop IS NOT NULL
    GROUP BY product, crop
)
SELECT *, if(mean_loss > 0, mean_cut * mean_gain / mean_loss, NULL) AS n_replaced FROM means
