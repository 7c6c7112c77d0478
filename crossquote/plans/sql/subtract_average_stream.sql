SELECT base, quote, window_start, l.venue || ' ' || h.venue AS venue_pair, h.price - l.price AS diff
FROM winning_averages l JOIN winning_averages h USING (window_start, base, quote)
WHERE l.venue < h.venue AND l.price <> h.price
  AND l.venue IN (SELECT venue FROM venues) AND h.venue IN (SELECT venue FROM venues)
  AND window_start + INTERVAL 2 MINUTE <= (SELECT max(window_start) FROM topic_averages)
