SELECT window_start, base, quote, venue, count(*) AS trade_count, count(*) FILTER (late) AS late_trades,
       sum(price * quantity) FILTER (NOT late) / sum(quantity) FILTER (NOT late) AS live_price,
       sum(price * quantity) / sum(quantity) AS full_price
FROM (SELECT *, (clock >= window_start + INTERVAL 2 MINUTE) IS TRUE AS late FROM clocked_trades)
GROUP BY ALL HAVING late_trades > 0
