SELECT key_time::DATE AS trade_day, base, quote, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(kept_quantity) AS volume_after, max(kept_id) AS last_trade_id
FROM (
    SELECT base, quote, venue, key_time, count(*) AS copies, arg_max(quantity, trade_id) AS kept_quantity,
           max(trade_id) AS kept_id
    FROM complete_trades GROUP BY ALL
)
GROUP BY ALL
