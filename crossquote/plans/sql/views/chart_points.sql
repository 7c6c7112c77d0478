-- Each venue's deviation from each other venue, where their published prices differ.
SELECT base, quote, window_start, s.venue AS selected_venue, o.venue AS other_venue,
       (o.price - s.price) / s.price AS deviation
FROM winning_averages s JOIN winning_averages o USING (window_start, base, quote)
WHERE s.price <> o.price AND s.price <> 0 AND s.venue IN (SELECT venue FROM venues)
  AND o.venue IN (SELECT venue FROM venues)
