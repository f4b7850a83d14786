-- Range-bound screen as of 2024-06-14 over the stored table merged with the newest downloads.
WITH good AS (
    SELECT *, regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', '') AS head
    FROM price_payloads
    WHERE status = 200 AND body IS NOT NULL
), ok AS (
    SELECT * FROM good
    WHERE head = 'Date,Open,High,Low,Close,Adj Close,Volume'
       OR starts_with(head, 'Date,Open,High,Low,Close,Adj Close,Volume,')
), exploded AS (
    SELECT request_id, stock, fetched_at,
           unnest(range(len(string_split(body, chr(10))))) AS pos,
           unnest(string_split(body, chr(10))) AS raw
    FROM ok
), lines AS (
    SELECT request_id, stock, fetched_at, CAST(pos AS INTEGER) AS line_no,
           regexp_replace(raw, chr(13) || '$', '') AS line
    FROM exploded WHERE pos > 0
), fields AS (
    SELECT *, string_split(line, ',') AS f FROM lines WHERE line <> ''
), typed AS (
    SELECT request_id, stock, fetched_at, line_no, line, len(f) AS n_fields,
           CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS date,
           TRY_CAST(f[2] AS DOUBLE) AS open, TRY_CAST(f[3] AS DOUBLE) AS high,
           TRY_CAST(f[4] AS DOUBLE) AS low, TRY_CAST(f[5] AS DOUBLE) AS close,
           TRY_CAST(f[6] AS DOUBLE) AS adj_close,
           CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS volume,
           f
    FROM fields
), bars AS (
    SELECT CASE WHEN stock = '^NSEI' THEN 'NIFTY_50' ELSE stock END AS stock, date,
           round_even(open * 100, 0) / 100 AS open, round_even(high * 100, 0) / 100 AS high,
           round_even(low * 100, 0) / 100 AS low, round_even(close * 100, 0) / 100 AS close,
           round_even(adj_close * 100, 0) / 100 AS adj_close, volume,
           row_number() OVER (PARTITION BY CASE WHEN stock = '^NSEI' THEN 'NIFTY_50' ELSE stock END, date ORDER BY fetched_at DESC, request_id DESC, line_no DESC) AS rn
    FROM typed WHERE date IS NOT NULL
), latest AS (
    SELECT stock, date, open, high, low, close, adj_close, volume FROM bars WHERE rn = 1
), merged AS (
SELECT d.* FROM daily_prices d
WHERE NOT EXISTS (SELECT 1 FROM latest n WHERE n.stock = d.stock AND n.date = d.date)
UNION ALL
SELECT * FROM latest
), wk AS (
    SELECT * FROM (WITH d AS (
        SELECT DISTINCT stock, date, open, high, low, close FROM merged WHERE date <= DATE '2024-06-14'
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
WHERE current_year = 2024 AND current_week_of_year = 24 AND coalesce(sma_c > 0 AND abs(close_c - sma_c) * 1000 <= 35 * sma_c AND weeks_above >= 6, false)
ORDER BY STOCKNAME
