WITH ranked AS (
    SELECT *, trade_id < max(trade_id) OVER same_key AS lost, count(*) OVER same_key AS collision,
           (trade_time, price, quantity) = arg_max((trade_time, price, quantity), trade_id) OVER same_key AS as_winner
    FROM usable_trades
    WINDOW same_key AS (PARTITION BY base, quote, venue, key_time)
)
SELECT base, quote, venue, count(*) AS trade_count, count(*) FILTER (lost) AS lost_trades,
       count(*) FILTER (lost AND as_winner) AS lost_repeats,
       sum(if(lost, quantity, 0)) / sum(quantity) AS lost_volume_share,
       max(collision) AS worst_collision
FROM ranked
GROUP BY ALL
