-- The trade topic's minute prices, without the minutes that are still open at its end.
SELECT window_start, base, quote, venue, sum(price * quantity) / nullif(sum(quantity), 0) AS price
FROM topic_trades
WHERE window_start + INTERVAL 2 MINUTE <= (SELECT max(trade_time) FROM topic_trades)
GROUP BY window_start, base, quote, venue
