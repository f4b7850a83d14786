-- Clean daily bars: benchmark renamed, prices rounded half to even, latest response per stock and date.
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
)
SELECT * FROM latest
