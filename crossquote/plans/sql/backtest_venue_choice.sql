WITH compared AS (
    SELECT *, cost <= min(cost) OVER market * (1 + 1e-9) AS cheapest,
           (sum(cost) OVER market - cost) / nullif(count(*) OVER market - 1, 0) AS others
    FROM fee_prices
    WINDOW market AS (PARTITION BY window_start, base, quote)
    QUALIFY others IS NOT NULL
), advice AS (
    SELECT window_start + INTERVAL 4 MINUTE AS window_start, base, quote, min(venue) AS venue
    FROM compared WHERE cheapest GROUP BY ALL
)
SELECT window_start::DATE AS trade_day, base, quote, venue, count(*) AS test_count,
       count(*) FILTER (cheapest) AS still_cheapest, avg(cost / others) AS mean_cost_ratio
FROM compared JOIN advice USING (window_start, base, quote, venue)
GROUP BY ALL
