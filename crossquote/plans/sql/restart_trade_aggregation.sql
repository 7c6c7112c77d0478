WITH closing AS (
    SELECT *, CASE WHEN window_start + INTERVAL 2 MINUTE <= max(trade_time) FILTER (in_first_run) OVER () THEN 1
                   WHEN window_start + INTERVAL 2 MINUTE <= max(trade_time) OVER () THEN 2 END AS run_no
    FROM topic_trades
)
SELECT window_start, base, quote, venue, sum(price * quantity) / nullif(sum(quantity), 0) AS price,
       count(*) AS trade_count, run_no
FROM closing
WHERE run_no = 2 OR (run_no = 1 AND in_first_run)
GROUP BY window_start, base, quote, venue, run_no
