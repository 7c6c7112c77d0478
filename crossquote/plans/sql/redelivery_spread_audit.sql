SELECT base, quote, window_start, l.venue || ' ' || h.venue AS venue_pair,
       CASE WHEN count(DISTINCT abs(price)) > 1
           THEN sum(if(a.venue = h.venue, price, 0)) - sum(if(a.venue = l.venue, price, 0)) END
           AS summed_diff,
       nullif(arg_max(price, message_id) FILTER (a.venue = h.venue)
           - arg_max(price, message_id) FILTER (a.venue = l.venue), 0)
           AS clean_diff,
       count(*) AS message_count
FROM venues l JOIN venues h ON l.venue < h.venue JOIN topic_averages a ON a.venue IN (l.venue, h.venue)
WHERE price IS NOT NULL
GROUP BY base, quote, window_start, l.venue, h.venue HAVING count(*) > count(DISTINCT a.venue)
