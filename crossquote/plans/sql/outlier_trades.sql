WITH centred AS (
    SELECT *, median(price) OVER listing_hour AS median_price, count(*) OVER listing_hour AS size
    FROM usable_trades
    WINDOW listing_hour AS (PARTITION BY hour_start, base, quote, venue)
), measured AS (
    SELECT *, round(abs(price / median_price - 1), 9) AS distance FROM centred WHERE size >= 5
)
SELECT trade_id, base, quote, venue, price, median_price, distance
FROM measured
QUALIFY distance > 0.05 AND distance > 10 * median(distance) OVER (PARTITION BY hour_start, base, quote, venue)
