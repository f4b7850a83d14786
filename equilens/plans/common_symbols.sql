-- Distinct symbols in both the listing and the invalid-symbol sheets.
SELECT symbol FROM listings INTERSECT SELECT stock_name FROM invalid_symbols
