SELECT base, quote, venue, trade_id AS last_trade_id, trade_time AS last_trade_time, price AS last_price,
       count(*) OVER (PARTITION BY base, quote, venue) AS trade_count
FROM usable_trades
QUALIFY row_number() OVER (PARTITION BY base, quote, venue ORDER BY trade_time DESC, trade_id DESC) = 1
