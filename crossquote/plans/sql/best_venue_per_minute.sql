SELECT window_start, base, quote, count(*)::INTEGER AS venue_count,
       min(venue) FILTER (price / lowest - 1 <= 1e-9) AS buy_venue, lowest AS buy_price,
       min(venue) FILTER (1 - price / highest <= 1e-9) AS sell_venue, highest AS sell_price,
       round(highest / lowest - 1, 9) AS edge
FROM contested_prices
GROUP BY window_start, base, quote, lowest, highest
