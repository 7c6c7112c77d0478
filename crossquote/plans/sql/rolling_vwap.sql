SELECT window_start, base, quote, venue, price, sum(turnover) OVER recent / sum(volume) OVER recent AS vwap_15m,
       sum(volume) OVER recent AS volume_15m, sum(turnover) OVER today / sum(volume) OVER today AS vwap_day
FROM minute_prices
WINDOW recent AS (PARTITION BY base, quote, venue ORDER BY window_start RANGE INTERVAL 14 MINUTE PRECEDING),
       today AS (PARTITION BY base, quote, venue, window_start::DATE ORDER BY window_start)
