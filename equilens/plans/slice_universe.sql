-- Sheet rows 2 to 51 in ordinal order, numbered from 1.
SELECT ordinal, CAST(row_number() OVER (ORDER BY ordinal) AS INTEGER) AS position, symbol, security_code
FROM (SELECT * FROM listings ORDER BY ordinal OFFSET 1 LIMIT 50)
