WITH stored AS (
    SELECT base, quote, venue, key_time, arg_max(quantity, trade_id) AS quantity FROM complete_trades GROUP BY ALL
), placed AS (
    SELECT *, key_time >= (
        SELECT date_trunc('minute', make_timestamp((epoch_us(min(received_at)) + 3 * epoch_us(max(received_at))) // 4))
        FROM trades
    ) AS live
    FROM stored
)
SELECT key_time::DATE AS trade_day, base, quote, count(*) FILTER (live) AS live_rows,
       count(*) FILTER (NOT live) AS cold_rows, sum(if(live, quantity, 0)) AS live_volume,
       sum(if(live, 0, quantity)) AS cold_volume, min(key_time) FILTER (live) AS oldest_live
FROM placed
GROUP BY ALL
