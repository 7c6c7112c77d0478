WITH chances AS (
    SELECT window_start, base, quote, b.venue AS buy_venue, s.venue AS sell_venue, least(b.volume, s.volume) AS size,
           b.cost, s.proceeds
    FROM fee_prices b JOIN fee_prices s USING (window_start, base, quote)
)
SELECT window_start::DATE AS trade_day, base, quote, buy_venue, sell_venue, count(*) AS profitable_minutes,
       sum(size) AS volume, sum(size * (proceeds - cost)) AS profit, max(round(proceeds / cost - 1, 9)) AS best_margin
FROM chances
WHERE round(proceeds / cost - 1, 9) > 0
GROUP BY ALL
