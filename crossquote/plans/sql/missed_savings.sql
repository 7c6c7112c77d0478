WITH compared AS (
    SELECT trade_id, trade_day, base, quote, t.venue, t.price, quantity, min(r.price) AS rival
    FROM usable_trades t JOIN minute_prices r USING (window_start, base, quote)
    WHERE t.venue <> r.venue
    GROUP BY ALL
)
SELECT trade_day, base, quote, venue, count(*) AS compared_trades,
       count(*) FILTER (price / rival - 1 > 1e-9) AS overpaid_trades,
       sum(price * quantity) AS turnover, sum(if(price / rival - 1 > 1e-9, (price - rival) * quantity, 0)) AS savings
FROM compared
GROUP BY ALL
