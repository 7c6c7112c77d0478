SELECT window_start, base, quote, venue, last(price ORDER BY message_id) AS price, count(*) AS deliveries,
       count(DISTINCT a.price) + (count(a.price) < count(*))::INTEGER > 1 AS changed
FROM topic_averages a
GROUP BY window_start, base, quote, venue
