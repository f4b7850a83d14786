-- Each listed row's first candidate (.NS, then .BO; none for the benchmark) with a 200 probe.
WITH c AS (
    SELECT ordinal, symbol, '' AS suffix, 1 AS priority FROM listings WHERE symbol = '^NSEI'
    UNION ALL SELECT ordinal, symbol, '.NS', 1 FROM listings WHERE symbol <> '^NSEI'
    UNION ALL SELECT ordinal, symbol, '.BO', 2 FROM listings WHERE symbol <> '^NSEI'
), ok AS (
    SELECT symbol, suffix, url,
           row_number() OVER (PARTITION BY symbol, suffix ORDER BY probed_at DESC, probe_id DESC) AS rn
    FROM symbol_probes WHERE status = 200
), g AS (
    SELECT c.ordinal, c.suffix, ok.url,
           row_number() OVER (PARTITION BY c.ordinal ORDER BY c.priority) AS pick
    FROM c JOIN ok ON ok.symbol = c.symbol AND ok.suffix = c.suffix AND ok.rn = 1
)
SELECT l.ordinal, l.symbol, g.ordinal IS NOT NULL AS resolved, g.suffix, g.url
FROM listings l LEFT JOIN g ON g.ordinal = l.ordinal AND g.pick = 1
