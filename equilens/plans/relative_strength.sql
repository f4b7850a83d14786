-- Weekly close over the NIFTY_50 benchmark's weekly close of the same week.
WITH wk AS (
    SELECT * FROM (
WITH d AS (
    SELECT DISTINCT stock, date, open, high, low, close FROM daily_prices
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
FROM span s
    )
)
SELECT w.stock, w.current_year, w.current_week_of_year, w.week_close, b.week_close AS benchmark_close,
       CASE WHEN b.week_close <> 0 THEN w.week_close / b.week_close END AS relative_strength
FROM wk w
LEFT JOIN (SELECT * FROM wk WHERE stock = 'NIFTY_50') b
  ON w.current_year = b.current_year AND w.current_week_of_year = b.current_week_of_year
