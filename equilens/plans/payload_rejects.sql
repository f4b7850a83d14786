-- Price responses that cannot be parsed, with the first failing reason.
WITH r AS (
    SELECT request_id, stock, status, error,
           CASE WHEN status IS NULL THEN 'request_failed'
                WHEN status <> 200 THEN 'http_status'
                WHEN body IS NULL OR body = '' THEN 'empty_body'
                WHEN NOT (regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', '') = 'Date,Open,High,Low,Close,Adj Close,Volume'
                          OR starts_with(regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', ''), 'Date,Open,High,Low,Close,Adj Close,Volume,'))
                     THEN 'not_csv' END AS reason
    FROM price_payloads
)
SELECT * FROM r WHERE reason IS NOT NULL
