SELECT date_trunc('minute', trade_time) AS window_start, base, quote, venue,
       sum(price * quantity) / nullif(sum(quantity), 0) AS price, sum(quantity) AS volume, count(*) AS trade_count
FROM complete_trades
GROUP BY ALL
