WITH rates AS (
    SELECT hour_start, base, quote, sum(price * quantity) / sum(quantity) AS rate FROM usable_trades GROUP BY ALL
), valued AS (
    SELECT t.hour_start, venue,
           price * quantity * if(t.quote = 'USD', 1,
           coalesce(direct.rate, via.rate * coin.rate, coin.rate / inverse.rate)) AS dollars
    FROM usable_trades t
    LEFT JOIN rates direct ON direct.hour_start = t.hour_start AND direct.base = t.quote AND direct.quote = 'USD'
    LEFT JOIN rates via ON via.hour_start = t.hour_start AND via.base = t.quote AND via.quote = 'XBT'
    LEFT JOIN rates inverse ON inverse.hour_start = t.hour_start AND inverse.base = 'XBT' AND inverse.quote = t.quote
    LEFT JOIN rates coin ON coin.hour_start = t.hour_start AND coin.base = 'XBT' AND coin.quote = 'USD'
)
SELECT *, usd_turnover / nullif(sum(usd_turnover) OVER (PARTITION BY hour_start), 0) AS market_share
FROM (
    SELECT hour_start, venue, count(*) AS trade_count, count(*) - count(dollars) AS unvalued_trades,
           coalesce(sum(dollars), 0) AS usd_turnover
    FROM valued GROUP BY ALL
)
