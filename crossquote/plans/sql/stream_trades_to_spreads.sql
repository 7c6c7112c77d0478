SELECT window_start, base, quote, l.venue AS low_venue, h.venue AS high_venue, h.price - l.price AS diff
FROM closed_averages l JOIN closed_averages h USING (window_start, base, quote)
WHERE l.venue < h.venue AND abs(h.price - l.price) > 1e-9 * greatest(abs(l.price), abs(h.price))
