-- uses: plot_readings
WITH loads AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(plot__loaded_at)))::DATE
               AS load_month
    FROM plots
), dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS month
    FROM plot_readings
    WHERE state IS NOT NULL AND crop IS NOT NULL
)
SELECT load_month, state, crop, metric, count(*) FILTER (month = load_month) AS new_readings,
       count(*) AS readings, avg(reading) AS plot_mean
FROM loads JOIN dated ON month <= load_month
GROUP BY load_month, state, crop, metric
