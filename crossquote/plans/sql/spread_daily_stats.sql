SELECT window_start::DATE AS trade_day, base, quote, low_venue, high_venue, count(*) AS minute_count,
       count(*) FILTER (gap > 0) AS high_dearer_minutes, avg(gap) AS mean_gap, stddev_samp(gap) AS stddev_gap,
       quantile_cont(abs(gap), 0.5) AS median_abs_gap, quantile_cont(abs(gap), 0.95) AS p95_abs_gap
FROM minute_gaps
GROUP BY ALL
