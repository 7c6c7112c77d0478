WITH first_deliveries AS (
    SELECT window_start, base, quote, venue, min(epoch_us(received_at) - epoch_us(window_start)) / 1e6 AS delay
    FROM topic_averages
    GROUP BY ALL
)
SELECT venue, date_trunc('hour', window_start) AS hour_start, count(*) AS average_count,
       count(*) FILTER (delay > 240) AS overdue_averages, avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds
FROM first_deliveries
GROUP BY ALL
