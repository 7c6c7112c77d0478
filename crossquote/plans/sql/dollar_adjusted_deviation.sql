WITH compared AS (
    SELECT window_start, base, p.venue, p.price, s.price AS selected_price
    FROM minute_prices p JOIN minute_prices s USING (window_start, base)
    WHERE p.quote = 'USDT' AND p.venue <> 'coinbase' AND s.quote = 'USD' AND s.venue = 'coinbase'
)
SELECT c.window_start, c.base, venue, rate AS usdt_rate, price * rate AS usd_price,
       round(price * rate / selected_price - 1, 9) AS deviation
FROM compared c ASOF JOIN (SELECT * FROM pair_rates WHERE base = 'USDT' AND quote = 'USD') r
  ON c.window_start >= r.window_start
