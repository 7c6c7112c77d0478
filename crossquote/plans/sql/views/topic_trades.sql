-- The valid messages of the trade topic.
SELECT *, date_trunc('minute', trade_time) AS window_start FROM judged_trade_messages WHERE reject_reason IS NULL
