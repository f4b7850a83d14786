-- Per-stock close range and volume axis top.
SELECT stock, min(close) AS min_close, max(close) AS max_close, max(volume) AS max_volume,
       CAST(max(volume) * 1.3 AS DOUBLE) AS volume_axis_max
FROM daily_prices GROUP BY stock
