WITH judged AS (
    SELECT *, CASE WHEN trade_time IS NULL THEN 'no_time'
                   WHEN (base <> '' AND quote <> '' AND venue <> '') IS NOT TRUE THEN 'no_listing'
                   WHEN venue NOT IN (SELECT venue FROM venues) THEN 'unknown_venue'
                   WHEN (isfinite(price) AND isfinite(quantity)) IS NOT TRUE THEN 'no_number'
                   WHEN price <= 0 OR quantity <= 0 THEN 'not_positive'
                   WHEN trade_id > min(trade_id) OVER (PARTITION BY trade_time, base, quote, venue, price, quantity)
                       THEN 'repeat'
                   ELSE 'ok' END AS verdict
    FROM utc_trades
)
SELECT received_at::DATE AS received_day, coalesce(j.venue, '') AS venue, verdict, count(*) AS trade_count,
       min(trade_id) AS first_trade_id
FROM judged j
GROUP BY ALL
