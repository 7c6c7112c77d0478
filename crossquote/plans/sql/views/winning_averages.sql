-- The last valid delivery of each average.
SELECT * FROM topic_averages
QUALIFY message_id = max(message_id) OVER (PARTITION BY window_start, base, quote, venue)
