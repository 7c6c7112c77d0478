SELECT t.trade_id, t.base, t.quote, t.venue, t.price, count(*) AS match_count, max(m.price) AS best_price
FROM (SELECT *, window_start + to_minutes(unnest([0, 1])) AS nearby FROM usable_trades) t
JOIN usable_trades m ON m.base = t.base AND m.quote = t.quote AND m.window_start = t.nearby
WHERE m.venue <> t.venue AND m.trade_time BETWEEN t.trade_time AND t.trade_time + INTERVAL 2 SECOND
  AND round(m.price / t.price, 9) >= 1.005
GROUP BY ALL
