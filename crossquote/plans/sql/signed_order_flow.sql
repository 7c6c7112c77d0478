SELECT date_trunc('minute', trade_time) AS window_start, base, quote, sum(greatest(amount, 0)) AS bought,
       sum(greatest(-amount, 0)) AS sold, sum(greatest(amount, 0)) / sum(quantity) AS buy_share, count(*) AS trade_count
FROM (SELECT DISTINCT * FROM bitfinex_trades WHERE amount <> 0)
GROUP BY ALL
