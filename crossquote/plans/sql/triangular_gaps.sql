SELECT d.window_start, d.venue, d.base, a.quote AS via, d.quote, d.price AS direct_price,
       a.price * b.price AS implied_price,
       round(a.price * b.price / d.price - 1, 9) AS gap
FROM minute_prices d
JOIN minute_prices a ON a.window_start = d.window_start AND a.venue = d.venue AND a.base = d.base
JOIN minute_prices b ON b.window_start = d.window_start AND b.venue = d.venue AND b.base = a.quote AND b.quote = d.quote
WHERE d.base <> d.quote AND a.quote NOT IN (d.base, d.quote)
