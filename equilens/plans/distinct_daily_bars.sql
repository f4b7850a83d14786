-- Daily rows collapsed on stock, date and the four prices.
SELECT DISTINCT stock, date, open, high, low, close FROM daily_prices
