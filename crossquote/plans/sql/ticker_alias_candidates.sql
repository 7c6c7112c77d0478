WITH homes AS (
    SELECT DISTINCT venue, base FROM usable_trades
), compared AS (
    SELECT quote, l.venue AS low_venue, l.base AS low_base, h.venue AS high_venue, h.base AS high_base,
           count(*) AS shared_minutes,
           count(*) FILTER (round(greatest(l.price, h.price) / least(l.price, h.price), 9) <= 1.02) AS close_minutes
    FROM minute_prices l JOIN minute_prices h USING (window_start, quote)
    WHERE l.venue < h.venue AND l.base <> h.base
    GROUP BY ALL
)
SELECT * FROM compared
WHERE close_minutes >= 5 AND 5 * close_minutes >= 4 * shared_minutes
  AND NOT EXISTS (SELECT 1 FROM homes a JOIN homes b USING (venue) WHERE a.base = low_base AND b.base = high_base)
