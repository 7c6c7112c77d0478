-- The minute prices that have a rival, with the extremes of their pair and minute.
SELECT *, min(price) OVER pair_minute AS lowest, max(price) OVER pair_minute AS highest
FROM minute_prices
WINDOW pair_minute AS (PARTITION BY window_start, base, quote)
QUALIFY count(*) OVER pair_minute > 1
