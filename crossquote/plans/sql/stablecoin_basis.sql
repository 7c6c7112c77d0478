SELECT i.*, direct.rate AS direct_usd
FROM (
    SELECT window_start, count(*)::INTEGER AS base_count, median(d.rate / t.rate) AS implied_usd
    FROM pair_rates d JOIN pair_rates t USING (window_start, base)
    WHERE d.quote = 'USD' AND t.quote = 'USDT' AND base NOT IN ('USD', 'USDT')
    GROUP BY ALL
) i LEFT JOIN pair_rates direct
  ON direct.window_start = i.window_start AND direct.base = 'USDT' AND direct.quote = 'USD'
