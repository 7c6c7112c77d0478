-- Trades with no null field and finite numbers.
SELECT *, date_trunc('millisecond', trade_time) AS key_time,
       2 * epoch_us(received_at) <= (SELECT epoch_us(min(received_at)) + epoch_us(max(received_at)) FROM trades)
           AS is_old
FROM utc_trades
WHERE trade_time IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND venue IS NOT NULL
  AND isfinite(price) AND isfinite(quantity)
