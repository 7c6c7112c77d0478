SELECT width_minutes, time_bucket(to_minutes(width_minutes), trade_time) AS window_start, base, quote, venue,
       first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time, trade_id) AS close_price, sum(quantity) AS volume,
       sum(price * quantity) / sum(quantity) AS vwap, count(*) AS trade_count
FROM (SELECT * EXCLUDE (window_start), unnest([1, 5, 60, 1440]) AS width_minutes FROM usable_trades)
GROUP BY ALL
