-- Per-stock validation counts of the stored daily table.
WITH v AS (
    SELECT stock, date, count(DISTINCT (open, high, low, close)) AS variants
    FROM daily_prices GROUP BY stock, date
), d AS (
    SELECT stock, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM daily_prices) GROUP BY stock
)
SELECT p.stock, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       (SELECT count(*) FROM v WHERE v.stock = p.stock AND v.variants > 1) AS conflicting_dates,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price_rows,
       count(*) FILTER (WHERE volume = 0) AS zero_volume_rows,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume_rows,
       count(*) FILTER (WHERE high < low OR low <= 0) AS bad_range_rows,
       min(date) AS first_date, max(date) AS last_date
FROM daily_prices p JOIN d USING (stock)
GROUP BY p.stock
