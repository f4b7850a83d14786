-- The benchmark's daily chart series.
SELECT stock, date, open, high, low, close, volume FROM daily_prices WHERE stock = 'NIFTY_50' ORDER BY date
