WITH marked AS (
    SELECT *, trade_time > lag(trade_time)
           OVER (PARTITION BY base, quote, venue ORDER BY trade_time) + INTERVAL 5 SECOND AS starts
    FROM usable_trades
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY base, quote, venue ORDER BY trade_time) AS burst FROM marked
)
SELECT base, quote, venue, min(trade_time) AS first_time, max(trade_time) AS last_time, count(*) AS trade_count,
       sum(quantity) AS volume, sum(price * quantity) / sum(quantity) AS vwap
FROM numbered
GROUP BY base, quote, venue, burst
HAVING count(*) >= 3 AND max(trade_time) + INTERVAL 65 SECOND <= (SELECT max(key_time) FROM usable_trades)
