-- Stored daily rows whose volume is known.
SELECT * FROM daily_prices WHERE volume IS NOT NULL
