-- Saved URLs whose stock is no longer listed.
SELECT sheet_row, stock_name, stock_url FROM saved_urls s
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.symbol = s.stock_name)
