-- The relative gap between every two venues that price a pair in the same minute.
SELECT window_start, base, quote, l.venue AS low_venue, h.venue AS high_venue,
       l.price AS low_price, h.price AS high_price, round(h.price / l.price - 1, 9) AS gap
FROM minute_prices l JOIN minute_prices h USING (window_start, base, quote)
WHERE l.venue < h.venue
