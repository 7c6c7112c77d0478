WITH arrivals AS (
    SELECT message_id, epoch_us(received_at) - min(epoch_us(received_at)) OVER () AS elapsed FROM trade_messages
), delivered AS (
    SELECT * FROM topic_trades JOIN (
        SELECT message_id, greatest(1, (8 * elapsed - 1) // greatest(max(elapsed) OVER (), 1) + 1) AS delivery_no
        FROM arrivals
    ) USING (message_id)
), clocks AS (
    SELECT n AS delivery_no, (SELECT max(trade_time) FROM delivered WHERE delivery_no <= n) AS clock
    FROM range(1, 9) t(n)
), published AS (
    SELECT window_start, base, quote, venue, closing AS delivery_no,
           sum(price * quantity) / nullif(sum(quantity), 0) AS average
    FROM (
        SELECT *, (SELECT min(c.delivery_no) FROM clocks c WHERE clock >= window_start + INTERVAL 2 MINUTE) AS closing
        FROM delivered
    ) d
    WHERE d.delivery_no <= closing
    GROUP BY window_start, base, quote, venue, closing
), stored AS (
    SELECT 'trade' AS kind, base, quote, NULL AS window_start, min(delivery_no) AS since
    FROM delivered GROUP BY base, quote, venue, date_trunc('millisecond', trade_time)
    UNION ALL
    SELECT 'average', base, quote, NULL, delivery_no FROM published
    UNION ALL
    SELECT 'diff', base, quote, window_start,
           (SELECT min(p.delivery_no) FROM published p WHERE p.window_start >= l.window_start + INTERVAL 2 MINUTE)
    FROM published l JOIN published h USING (window_start, base, quote)
    WHERE l.venue < h.venue AND abs(h.average - l.average) > 1e-9 * greatest(abs(l.average), abs(h.average))
      AND l.venue IN (SELECT venue FROM venues) AND h.venue IN (SELECT venue FROM venues)
)
SELECT delivery_no::INTEGER AS delivery_no, base, quote, count(*) FILTER (kind = 'trade') AS trade_rows,
       count(*) FILTER (kind = 'average') AS average_rows, count(*) FILTER (kind = 'diff') AS diff_rows,
       max(window_start) AS newest_diff
FROM stored JOIN clocks ON since <= delivery_no
GROUP BY ALL
HAVING trade_rows > 0
