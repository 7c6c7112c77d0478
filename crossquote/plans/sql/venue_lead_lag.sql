SELECT l.base, l.quote, l.venue AS low_venue, h.venue AS high_venue, lag_minutes, count(*) AS sample_count,
       CASE WHEN count(DISTINCT l.log_return) > 1 AND count(DISTINCT h.log_return) > 1
           THEN corr(l.log_return, h.log_return) END
           AS correlation
FROM (SELECT *, unnest(range(-3, 4))::INTEGER AS lag_minutes FROM minute_returns) l
JOIN minute_returns h
  ON h.base = l.base AND h.quote = l.quote AND l.venue < h.venue
  AND h.window_start = l.window_start + to_minutes(lag_minutes)
GROUP BY ALL HAVING count(*) >= 10
