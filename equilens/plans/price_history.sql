-- Seven chart columns of every stored daily row.
SELECT stock, date, open, high, low, close, volume FROM daily_prices ORDER BY stock, date
