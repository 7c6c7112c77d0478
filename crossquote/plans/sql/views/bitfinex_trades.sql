-- The trades that the bitfinex feed publishes, with their signed amounts.
WITH fields AS (
    SELECT frame_id, trade.mts AS mts, trade.price AS price, trade.amount AS amount, substr(trade.symbol, 2) AS symbol
    FROM bitfinex_frames WHERE kind = 'new_trade'
), split AS (
    SELECT *, if(length(symbol) = 6, [symbol[1:3], symbol[4:6]], string_split(symbol, ':')) AS tickers FROM fields
)
SELECT make_timestamp(mts * 1000) AS trade_time, standard_ticker(tickers[1]) AS base,
       standard_ticker(tickers[2]) AS quote,
       'bitfinex' AS venue, price, abs(amount) AS quantity, amount, frame_id
FROM split
WHERE mts IS NOT NULL AND isfinite(price) AND isfinite(amount) AND len(tickers) = 2 AND tickers[1] <> ''
  AND tickers[2] <> ''
