SELECT date_trunc('hour', window_start) AS hour_start, base, quote, venue, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility, max(abs(log_return)) AS largest_move
FROM minute_returns
GROUP BY ALL
