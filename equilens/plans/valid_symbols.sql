-- Listed rows whose symbol is not in the invalid-symbol sheet.
SELECT ordinal, symbol FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM invalid_symbols i WHERE i.stock_name = l.symbol)
