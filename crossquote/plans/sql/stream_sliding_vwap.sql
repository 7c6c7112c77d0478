SELECT t.window_start - to_minutes(age) AS window_start, base, quote, venue,
       sum(price * quantity) / sum(quantity) AS vwap, sum(quantity) AS volume, count(*) AS trade_count
FROM (SELECT *, unnest(range(5)) AS age FROM usable_trades) t
WHERE t.window_start + to_minutes(6 - age) <= (SELECT max(trade_time) FROM usable_trades)
GROUP BY ALL
