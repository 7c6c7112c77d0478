WITH closing AS (
    SELECT *, CASE WHEN window_start + INTERVAL 2 MINUTE <= max(window_start) FILTER (in_first_run) OVER () THEN 1
                   WHEN window_start + INTERVAL 2 MINUTE <= max(window_start) OVER () THEN 2 END AS run_no
    FROM topic_averages
), counted AS (
    SELECT * FROM closing
    WHERE (run_no = 2 OR (run_no = 1 AND in_first_run)) AND venue IN (SELECT venue FROM venues)
    QUALIFY message_id = max(message_id) OVER (PARTITION BY window_start, base, quote, venue)
)
SELECT base, quote, window_start, l.venue || ' ' || h.venue AS venue_pair, h.price - l.price AS diff, l.run_no
FROM counted l JOIN counted h USING (window_start, base, quote)
WHERE l.venue < h.venue AND l.price <> h.price
