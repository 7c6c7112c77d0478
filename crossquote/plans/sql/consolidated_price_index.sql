SELECT window_start, base, quote, count(*)::INTEGER AS venue_count, sum(p.volume) AS volume,
       sum(turnover) / sum(p.volume) AS vwap,
       median(price) AS median_price, max(p.volume) / sum(p.volume) AS top_venue_share
FROM minute_prices p
GROUP BY ALL
