SELECT base, quote, date_trunc('millisecond', t.trade_time) AS trade_time, venue,
       arg_max(price, message_id) AS price, arg_max(quantity, message_id) AS quantity
FROM topic_trades t
GROUP BY ALL
