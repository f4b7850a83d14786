-- Download URL per listed symbol and exchange suffix, 2022-01-01 to 2024-06-15 (midnight India time).
WITH c AS (
    SELECT ordinal, symbol, '' AS suffix, 1 AS priority FROM listings WHERE symbol = '^NSEI'
    UNION ALL SELECT ordinal, symbol, '.NS', 1 FROM listings WHERE symbol <> '^NSEI'
    UNION ALL SELECT ordinal, symbol, '.BO', 2 FROM listings WHERE symbol <> '^NSEI'
)
SELECT ordinal, symbol, suffix, CAST(priority AS INTEGER) AS priority,
       'https://quotes.feed-example.test/v7/finance/download/'
       || replace(replace(replace(url_encode(symbol), '+', '%20'), '*', '%2A'), '%7E', '~')
       || suffix || '?period1=1640975400&period2=1718389800&interval=1d&events=history&includeAdjustedClose=true' AS url
FROM c
