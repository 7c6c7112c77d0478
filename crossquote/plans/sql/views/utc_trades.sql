-- The archive with its times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(trade_time)) AS trade_time,
       make_timestamp(epoch_us(received_at)) AS received_at)
FROM trades
