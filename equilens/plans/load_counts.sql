-- Symbol resolution progress counts.
SELECT (SELECT count(*) FROM listings) AS listed,
       (SELECT count(DISTINCT symbol) FROM listings) AS listed_distinct,
       (SELECT count(*) FROM saved_urls) AS saved,
       (SELECT count(DISTINCT stock_name) FROM saved_urls) AS saved_distinct,
       (SELECT count(DISTINCT stock_name) FROM invalid_symbols) AS invalid_distinct
