-- The trades that the coinbase feed publishes.
WITH fields AS (
    SELECT document ->> '$.type' AS kind, document ->> '$.time' AS time_text, document ->> '$.price' AS price,
           document ->> '$.size' AS quantity, string_split(document ->> '$.product_id', '-') AS tickers
    FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS document FROM coinbase_frames)
)
SELECT real_time(time_text) AS trade_time, standard_ticker(tickers[1]) AS base, standard_ticker(tickers[2]) AS quote,
       'coinbase' AS venue, price, quantity
FROM fields
WHERE kind = 'match' AND trade_time IS NOT NULL AND finite_number(price) IS NOT NULL
  AND finite_number(quantity) IS NOT NULL
  AND len(tickers) = 2 AND tickers[1] <> '' AND tickers[2] <> ''
