SELECT venue, delay_seconds, count(*) AS trade_count,
       count(*) FILTER (clock - to_seconds(delay_seconds) >= window_start + INTERVAL 1 MINUTE) AS late_trades
FROM (SELECT *, unnest([0, 10, 30, 60, 120, 300, 900]) AS delay_seconds FROM clocked_trades)
GROUP BY ALL
