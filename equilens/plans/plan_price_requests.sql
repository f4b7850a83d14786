-- Saved URLs with period1/period2 replaced by name, numbered in sheet order and cut into batches of 70.
SELECT sheet_row, stock_name AS stock,
       regexp_replace(regexp_replace(stock_url, '([?&]period1=)[^&#]*', '\11640975400'), '([?&]period2=)[^&#]*', '\11718389800') AS url,
       row_number() OVER (ORDER BY sheet_row) - 1 AS seq,
       CAST((row_number() OVER (ORDER BY sheet_row) - 1) // 70 AS INTEGER) AS batch_no
FROM saved_urls
