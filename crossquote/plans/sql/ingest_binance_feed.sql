SELECT concat_ws(',', instant_text(trade_time), base, quote, venue) AS msg_key, price || ',' || quantity AS msg_value
FROM binance_trades
