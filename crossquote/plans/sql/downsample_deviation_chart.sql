SELECT base, quote, other_venue AS venue, time_bucket(INTERVAL 15 MINUTE, window_start) AS bucket_start,
       count(*) AS point_count,
       arg_min(deviation, window_start) AS first_deviation, arg_max(deviation, window_start) AS last_deviation,
       min(deviation) AS min_deviation, max(deviation) AS max_deviation
FROM chart_points
WHERE selected_venue = 'coinbase'
GROUP BY ALL
