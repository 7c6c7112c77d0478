WITH sent AS (
    SELECT trade_time, base, quote, venue, price, quantity FROM bitfinex_trades
    UNION ALL
    SELECT trade_time, base, quote, venue, try_cast(price AS DOUBLE), try_cast(quantity AS DOUBLE)
    FROM (FROM binance_trades UNION ALL FROM coinbase_trades UNION ALL FROM hitbtc_trades UNION ALL FROM kraken_trades)
), fed AS (
    -- The listing as it is read back from the message's key, which has no escaping.
    SELECT trade_time, k[1] AS base, k[2] AS quote, k[3] AS venue, price, quantity
    FROM (SELECT trade_time, string_split(concat_ws(',', base, quote, venue), ',') AS k, price, quantity FROM sent)
    WHERE k[1] <> '' AND k[2] <> '' AND k[3] <> ''
), published AS (
    SELECT date_trunc('minute', trade_time) AS window_start, base, quote, venue,
           sum(price * quantity) / nullif(sum(quantity), 0) AS average
    FROM fed
    WHERE date_trunc('minute', trade_time) + INTERVAL 2 MINUTE <= (SELECT max(trade_time) FROM fed)
    GROUP BY ALL
)
SELECT base, quote, window_start, l.venue || ' ' || h.venue AS venue_pair, h.average - l.average AS diff
FROM published l JOIN published h USING (window_start, base, quote)
WHERE l.venue < h.venue AND abs(h.average - l.average) > 1e-9 * greatest(abs(l.average), abs(h.average))
  AND window_start + INTERVAL 2 MINUTE <= (SELECT max(window_start) FROM published)
