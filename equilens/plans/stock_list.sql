-- Distinct stored stocks in ascending binary order, numbered from 1.
SELECT row_number() OVER (ORDER BY stock COLLATE "binary") AS position, stock
FROM (SELECT DISTINCT stock FROM daily_prices)
