-- The listed-stock sheet, symbols and codes untouched.
SELECT ordinal, symbol, security_code FROM listings
