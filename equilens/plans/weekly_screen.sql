-- Range-bound screen for the week containing 2022-06-15, bars after it dropped.
WITH wk AS (
    SELECT * FROM (WITH d AS (
        SELECT DISTINCT stock, date, open, high, low, close FROM daily_prices WHERE date <= DATE '2022-06-15'
    ), k AS (
        SELECT *, CAST(year(date) AS INTEGER) AS current_year,
               CAST((dayofyear(date) + dayofweek(date_trunc('year', date)) - 1) // 7 + 1 AS INTEGER) AS current_week_of_year
        FROM d
    ), span AS (
        SELECT stock, current_year, current_week_of_year, min(date) AS d0, max(date) AS d1,
               max(high) AS week_high, min(low) AS week_low
        FROM k GROUP BY ALL
    )
    SELECT s.stock, s.current_year, s.current_week_of_year,
           (SELECT min(open) FROM k WHERE k.stock = s.stock AND k.date = s.d0) AS week_open,
           s.week_high, s.week_low,
           (SELECT max(close) FROM k WHERE k.stock = s.stock AND k.date = s.d1) AS week_close
    FROM span s)
), c AS (
    SELECT *, CAST(round(week_close * 100) AS BIGINT) AS close_c FROM wk
), s AS (
    SELECT *, sum(close_c) OVER w30 AS s30, count(close_c) OVER w30 AS n30
    FROM c WINDOW w30 AS (PARTITION BY stock ORDER BY current_year, current_week_of_year ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), m AS (
    SELECT *, CASE WHEN n30 > 0 THEN sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)) END AS sma_c FROM s
), r AS (
    SELECT *,
        CASE WHEN sma_c <> 0 THEN sign((close_c - sma_c) * sma_c) * ((2 * abs((close_c - sma_c) * 10000) + abs(sma_c)) // (2 * abs(sma_c))) / 100.0 END AS pct_diff,
        CASE WHEN CAST(round(week_low * 100) AS BIGINT) <> 0 THEN
            sign((CAST(round(week_high * 100) AS BIGINT) - CAST(round(week_low * 100) AS BIGINT)) * CAST(round(week_low * 100) AS BIGINT))
            * ((2 * abs((CAST(round(week_high * 100) AS BIGINT) - CAST(round(week_low * 100) AS BIGINT)) * 10000) + abs(CAST(round(week_low * 100) AS BIGINT))) // (2 * abs(CAST(round(week_low * 100) AS BIGINT)))) / 100.0 END AS range_pct,
        CAST(count(CASE WHEN close_c > sma_c THEN 1 END) OVER (PARTITION BY stock ORDER BY current_year, current_week_of_year ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS INTEGER) AS weeks_above
    FROM m
)
SELECT stock AS STOCKNAME, current_year AS CURRENTYEAR, current_week_of_year AS CURRENTWEEK_OF_YEAR,
       weeks_above AS CONSECUTIVE_WEEKS_Above_SMA, week_open AS WEEK_OPEN, week_high AS WEEK_HIGH,
       week_low AS WEEK_LOW, week_close AS WEEK_CLOSE, sma_c / 100.0 AS "30_WEEK_SMA",
       pct_diff AS "30_WEEK_PCT_DIFF", range_pct AS WEEKLY_ATR_PCT_RANGE
FROM r
WHERE current_year = 2022 AND current_week_of_year = 25 AND coalesce(sma_c > 0 AND abs(close_c - sma_c) * 1000 <= 35 * sma_c AND weeks_above >= 6, false)
ORDER BY STOCKNAME
