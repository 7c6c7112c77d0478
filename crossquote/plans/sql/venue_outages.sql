WITH pauses AS (
    SELECT venue, lag(trade_time) OVER (PARTITION BY venue ORDER BY trade_time) AS silent_from,
           trade_time AS silent_until
    FROM usable_trades
    QUALIFY silent_until > silent_from + INTERVAL 120 SECOND
)
SELECT p.venue, silent_from, silent_until, count(trade_id) AS trades_elsewhere
FROM pauses p LEFT JOIN usable_trades t ON t.trade_time > silent_from AND t.trade_time < silent_until
GROUP BY ALL
