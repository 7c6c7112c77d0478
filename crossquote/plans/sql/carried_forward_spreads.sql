WITH in_force AS (
    SELECT p.window_start + to_minutes(step) AS window_start, base, quote, venue, arg_min(price, step) AS newest,
           min(step)::INTEGER AS age
    FROM (SELECT *, unnest(range(6)) AS step FROM minute_prices) p
    GROUP BY ALL
)
SELECT window_start, base, quote, l.venue AS low_venue, h.venue AS high_venue, round(h.newest / l.newest - 1, 9) AS gap,
       l.age AS low_age, h.age AS high_age
FROM in_force l JOIN in_force h USING (window_start, base, quote)
WHERE l.venue < h.venue AND window_start <= (SELECT max(window_start) FROM minute_prices)
