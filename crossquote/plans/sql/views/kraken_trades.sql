-- The trades that the kraken feed publishes.
WITH elements AS (
    SELECT string_split(document ->> '$[#-1]', '/') AS tickers, unnest(json_extract(document, '$[1][*]')) AS element
    FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS document FROM kraken_frames)
    WHERE (document ->> '$[#-2]') = 'trade'
), fields AS (
    SELECT tickers, element ->> '$[0]' AS price, element ->> '$[1]' AS quantity, element ->> '$[2]' AS time_text
    FROM elements
)
SELECT make_timestamp((try_cast(time_text AS DECIMAL(24, 6)) * 1000000)::BIGINT) AS trade_time,
       standard_ticker(tickers[1]) AS base, standard_ticker(tickers[2]) AS quote, 'kraken' AS venue, price, quantity
FROM fields
WHERE finite_number(time_text) IS NOT NULL AND finite_number(price) IS NOT NULL AND finite_number(quantity) IS NOT NULL
  AND len(tickers) = 2 AND tickers[1] <> '' AND tickers[2] <> ''
