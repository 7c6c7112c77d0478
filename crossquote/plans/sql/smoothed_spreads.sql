SELECT g.window_start, base, quote, low_venue, high_venue, g.gap,
       sum(e.gap * pow(0.5, date_diff('minute', e.window_start, g.window_start) / 10))
           / sum(pow(0.5, date_diff('minute', e.window_start, g.window_start) / 10)) AS smoothed_gap
FROM minute_gaps g JOIN minute_gaps e USING (base, quote, low_venue, high_venue)
WHERE e.window_start <= g.window_start
GROUP BY ALL
