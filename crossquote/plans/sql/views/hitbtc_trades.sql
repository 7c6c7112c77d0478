-- The trades that the hitbtc feed publishes.
WITH elements AS (
    SELECT symbol, unnest(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.data[*]')) AS element
    FROM hitbtc_frames WHERE kind = 'updateTrades'
), fields AS (
    SELECT symbol, element ->> '$.timestamp' AS time_text, element ->> '$.price' AS price,
           element ->> '$.quantity' AS quantity
    FROM elements
)
SELECT real_time(time_text) AS trade_time, base, quote, venue, price, quantity
FROM fields JOIN listed_symbols USING (symbol)
WHERE venue = 'hitbtc' AND trade_time IS NOT NULL AND finite_number(price) IS NOT NULL
  AND finite_number(quantity) IS NOT NULL
