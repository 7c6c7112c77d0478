-- Each listing's logarithmic return since the minute just before.
SELECT p.window_start, p.base, p.quote, p.venue, round(ln(p.price / b.price), 9) AS log_return
FROM minute_prices p JOIN minute_prices b
  ON p.base = b.base AND p.quote = b.quote AND p.venue = b.venue AND p.window_start = b.window_start + INTERVAL 1 MINUTE
