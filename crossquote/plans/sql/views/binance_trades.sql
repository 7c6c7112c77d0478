-- The trades that the binance feed publishes.
WITH fields AS (
    SELECT venue, document ->> '$.data.s' AS symbol, document ->> '$.data.T' AS millis,
           document ->> '$.data.p' AS price, document ->> '$.data.q' AS quantity
    FROM binance_documents
)
SELECT make_timestamp(try_cast(millis AS BIGINT) * 1000) AS trade_time, base, quote, venue, price, quantity
FROM fields JOIN listed_symbols USING (venue, symbol)
WHERE regexp_full_match(millis, '-?\d+') AND finite_number(price) IS NOT NULL AND finite_number(quantity) IS NOT NULL
