SELECT message_id, t.trade_time, t.base, t.quote, t.venue, t.price, t.quantity, j.reject_reason
FROM judged_trade_messages j LEFT JOIN topic_trades t USING (message_id)
