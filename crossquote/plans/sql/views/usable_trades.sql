-- Complete trades with a positive price and quantity.
SELECT *, date_trunc('minute', trade_time) AS window_start, date_trunc('hour', trade_time) AS hour_start,
       trade_time::DATE AS trade_day
FROM complete_trades
WHERE price > 0 AND quantity > 0
