SELECT base, quote, key_time AS trade_time, venue, trade_id, price, quantity,
       CASE WHEN is_old THEN 'kept' WHEN bool_or(is_old) OVER same_key THEN 'updated' ELSE 'inserted' END AS outcome
FROM complete_trades
WINDOW same_key AS (PARTITION BY base, quote, key_time, venue)
QUALIFY row_number() OVER (same_key ORDER BY is_old, trade_id DESC) = 1
