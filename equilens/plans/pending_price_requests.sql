-- Saved requests with no good response: response count and the latest response's status.
WITH req AS (SELECT DISTINCT stock_name AS stock FROM saved_urls),
p AS (
    SELECT stock, status, fetched_at, request_id,
           status = 200 AND body IS NOT NULL AND (
               regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', '') = 'Date,Open,High,Low,Close,Adj Close,Volume'
               OR starts_with(regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', ''), 'Date,Open,High,Low,Close,Adj Close,Volume,')) AS good
    FROM price_payloads
),
last AS (
    SELECT stock, status AS last_status,
           row_number() OVER (PARTITION BY stock ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM p
)
SELECT r.stock, CAST((SELECT count(*) FROM p WHERE p.stock = r.stock) AS BIGINT) AS responses,
       (SELECT last_status FROM last WHERE last.stock = r.stock AND rn = 1) AS last_status
FROM req r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.stock = r.stock AND p.good)
