-- Each trade with the newest trade time among those that arrived before it.
SELECT *, max(trade_time) OVER (ORDER BY trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
FROM usable_trades
