SELECT window_start::DATE AS trade_day, base, quote, venue, count(*) AS contested_minutes,
       count(*) FILTER (round(price / lowest - 1, 9) = 0) AS cheapest_minutes,
       count(*) FILTER (round(highest / price - 1, 9) = 0) AS dearest_minutes,
       avg(round(price / lowest - 1, 9)) AS mean_markup
FROM contested_prices
GROUP BY ALL
