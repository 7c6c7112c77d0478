WITH renamed AS (
    SELECT window_start, if(base = 'USDT', 'USD', base) AS base, if(quote = 'USDT', 'USD', quote) AS quote, venue,
           price, quantity, 'USDT' IN (u.base, u.quote) AS moved
    FROM usable_trades u
), merged AS (
    SELECT window_start, base, quote, venue, sum(price * quantity) / sum(quantity) AS price,
           bool_or(moved) AS any_moved, bool_and(moved) AS all_moved
    FROM renamed WHERE NOT moved OR base <> quote GROUP BY window_start, base, quote, venue
)
SELECT window_start, base, quote, l.venue AS low_venue, h.venue AS high_venue, l.price AS low_price,
       h.price AS high_price,
       CASE WHEN l.all_moved OR h.all_moved THEN 'inserted'
            WHEN l.any_moved OR h.any_moved THEN 'revised' ELSE 'kept' END AS outcome
FROM merged l JOIN merged h USING (window_start, base, quote)
WHERE l.venue < h.venue
