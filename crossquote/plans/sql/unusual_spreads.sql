SELECT window_start, base, quote, low_venue, high_venue, gap, count(*) OVER history AS history_count,
       (gap - avg(gap) OVER history) / stddev_samp(gap) OVER history AS z_score
FROM minute_gaps
WINDOW history AS (PARTITION BY base, quote, low_venue, high_venue ORDER BY window_start
                   RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY history_count >= 5 AND min(gap) OVER history < max(gap) OVER history AND round(abs(z_score), 6) >= 3
